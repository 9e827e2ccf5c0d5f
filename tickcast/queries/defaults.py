"""Default parameters for the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from tickcast.sources.scratch import generate_scratch_path
from tickcast.sources.store import Store

# The time at which the tables were exported.
NOW = datetime(2024, 1, 29)

# A feed replay starts its simulated clock at REPLAY_START, then advances it to each of REPLAY_STOPS in order.
REPLAY_START = datetime(2024, 1, 28, 23)
REPLAY_STOPS = (datetime(2024, 1, 29, 6), datetime(2024, 1, 29, 12, 30))

LEADING_SYMBOL = "KORVAUSD"
FEATURED_SYMBOLS = ("KORVAUSD", "TELMOUSD", "ULDRAUSD")


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in the cluster's shared scratch directory."""
    return Store(spark, generate_scratch_path(spark, purpose))
