"""Publish the dashboard's data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tickcast.analytics.charts import COMPARISON_LOOKBACK, build_dashboard
from tickcast.functions.times import HOUR, MINUTE, instant
from tickcast.sources.store import Store
from tickcast.sources.tables import Table

REFRESH_INTERVAL = 5 * MINUTE


def refresh_dashboard(
    ticks: DataFrame,
    forecasts: DataFrame,
    charts: Table,
    now: datetime,
    grain: timedelta = HOUR,
) -> DataFrame:
    """Replace the chart data once it is fully written, and return it. Stored rows include an ``as_of`` timestamp."""
    charts.replace(
        build_dashboard(ticks, forecasts, now, grain).withColumn("as_of", instant(now))
    )
    return charts.read().drop("as_of")


def refresh_from_store(
    store: Store, charts: Table, now: datetime, grain: timedelta = HOUR
) -> DataFrame:
    """Run :func:`refresh_dashboard`, reading only the date range that the charts need from ``store``."""
    start = now - COMPARISON_LOOKBACK
    return refresh_dashboard(
        store.ticks.read_since(start),
        store.forecasts.read_since(start),
        charts,
        now,
        grain,
    )


def get_last_refresh_time(charts: Table) -> datetime | None:
    """Return the ``as_of`` timestamp of the published charts, or None if the table is empty."""
    return charts.read().selectExpr("max(as_of)").first()[0]
