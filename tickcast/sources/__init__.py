"""Readers and writers for Parquet tables, landing zone files, JSON documents and relational databases."""
