"""Batch jobs that combine operators and the model with reads and writes. Every job is safe to rerun."""
