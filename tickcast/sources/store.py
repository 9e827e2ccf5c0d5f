"""Definitions and storage locations of the tables shared across jobs."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import SparkSession

from tickcast import schemas
from tickcast.schemas import TIMESTAMP_TYPE
from tickcast.sources.files import Folder
from tickcast.sources.tables import Table, TableSpec, quote_sql_string

TICKS_TABLE = "coin_ticks"
FORECASTS_TABLE = "coin_forecasts"
TIMELINE_VIEW = "coin_data_with_forecasts"

_TIMELINE_SQL = """
SELECT symbol, event_time AS time, price AS actual_price, NULL AS predicted_price, NULL AS lower_bound,
       NULL AS upper_bound, 'actual' AS data_type, ingest_ts AS timestamp, day
FROM {ticks}
UNION ALL
SELECT symbol, forecast_time, NULL, predicted_price, lower_bound, upper_bound, 'forecast', created_at, day
FROM {forecasts}
"""

TICKS = TableSpec.daily(schemas.TICKS_SCHEMA, ("symbol", "event_time"), "event_time")

FORECASTS = TableSpec.daily(
    schemas.FORECASTS_SCHEMA, ("symbol", "forecast_time"), "forecast_time"
)

QUARANTINE = TableSpec(
    f"{schemas.TICKS_SCHEMA}, violation string",
    ("symbol", "event_time"),
    partition_name="load_name",
    partition_sql="load_name",
)

REJECTS = TableSpec.daily(
    f"frame_id bigint, element_index int, received_at {TIMESTAMP_TYPE}, symbol string, bad_field string, reason string, "
    "content string",
    ("frame_id", "element_index"),
    "received_at",
)

REJECTED_RUNS = TableSpec.daily(
    f"run_id bigint, first_bad_write bigint, created_at {TIMESTAMP_TYPE}, missing_value boolean, symbol_too_long boolean, "
    "bad_number boolean",
    ("run_id",),
    "created_at",
)

RUN_LOG = TableSpec.daily(
    f"run_time {TIMESTAMP_TYPE}, job string, symbol string, status string, forecast_points bigint, error string",
    ("run_time", "job", "symbol"),
    "run_time",
)

VIOLATIONS = TableSpec(
    f"relation string, symbol string, time {TIMESTAMP_TYPE}, row_count bigint, missing_value boolean, "
    "symbol_too_long boolean, repeated_key boolean",
    ("relation", "symbol", "time"),
)

CHARTS = TableSpec(
    f"chart string, symbol string, metric string, bucket {TIMESTAMP_TYPE}, value double, as_of {TIMESTAMP_TYPE}",
    ("chart", "symbol", "metric", "bucket"),
    partition_name="dataset",
    partition_sql="chart",
)


class Store:
    """A root directory with one subdirectory per table, and the catalog ``database`` they are registered in.

    Tables are created on first use. The default database name is derived from a hash of the root directory's URL.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        url = Folder(spark, self.location).url()
        self.database = (
            database or f"tickcast_{hashlib.sha256(url.encode()).hexdigest()[:12]}"
        )
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} cannot name a database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quote_sql_string(url)}"
        )

    def path(self, name: str) -> str:
        """Return the path of the table or document directory ``name``."""
        return f"{self.location}/{name}"

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location of the streaming ``job``."""
        return self.path(f"checkpoints/{job}")

    def table(self, name: str, spec: TableSpec) -> Table:
        """Return the table ``name``, creating it if it does not exist."""
        return Table(
            self.spark, f"{self.database}.{name}", self.path(name), spec
        ).create()

    def create_timeline(self) -> str:
        """Create the tick and forecast tables and their union view if missing, and return the view name."""
        view_name = f"{self.database}.{TIMELINE_VIEW}"
        union_sql = _TIMELINE_SQL.format(
            ticks=self.ticks.name, forecasts=self.forecasts.name
        )
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {union_sql}")
        return view_name

    @cached_property
    def ticks(self) -> Table:
        """Price snapshots, keyed by symbol and event time. The first write wins."""
        return self.table(TICKS_TABLE, TICKS)

    @cached_property
    def forecasts(self) -> Table:
        """Predictions, keyed by symbol and target time. The last write wins, whether hourly or per-minute."""
        return self.table(FORECASTS_TABLE, FORECASTS)

    @cached_property
    def quarantine(self) -> Table:
        """Typed ticks rejected during a load, with the constraint they violated."""
        return self.table("quarantined_ticks", QUARANTINE)

    @cached_property
    def rejects(self) -> Table:
        """Invalid tickers for tracked symbols and malformed landing-file lines, with their raw content."""
        return self.table("rejected_tickers", REJECTS)

    @cached_property
    def refused_runs(self) -> Table:
        """Model runs rejected because a row violated a constraint."""
        return self.table("refused_runs", REJECTED_RUNS)

    @cached_property
    def run_log(self) -> Table:
        """The outcome of each scheduled forecast run for each symbol."""
        return self.table("forecast_runs", RUN_LOG)

    @cached_property
    def violations(self) -> Table:
        """The keys that violated a constraint in the last bulk load."""
        return self.table("load_violations", VIOLATIONS)

    @cached_property
    def charts(self) -> Table:
        """Dashboard data, partitioned by chart."""
        return self.table("dashboard", CHARTS)
