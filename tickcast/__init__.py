"""Tick ingestion, per-symbol price forecasting and forecast analytics on Apache Spark."""

__version__ = "0.1.0"
