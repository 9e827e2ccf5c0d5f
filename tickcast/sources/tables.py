"""Partitioned Parquet tables in the Spark catalog, which any session or SQL client can read by name.

Rows are appended with plain inserts. Updates are copy-on-write: affected partitions are written to a new directory
and the catalog is repointed with ``ALTER TABLE ... SET LOCATION``. A failed rewrite therefore loses no data, readers
are unaffected, and no file is ever deleted. A table supports one writer at a time, and concurrent processes must share
a metastore.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hour
from pyspark.sql.types import StructType

from tickcast.functions.times import DAY, epoch_seconds_sql, literal_sql
from tickcast.operators.spans import Spans, time_span_filter
from tickcast.sources.files import Folder, get_sortable_timestamp, generate_folder_name

BATCH_ID = "batch_id"

# Spark cannot skip Parquet row groups on a TIMESTAMP_NTZ column, so daily tables also store the time as an integer.
EPOCH_MINUTE = "epoch_minute"
_DAY_SQL = "CAST({} AS DATE)"
_MINUTE_SQL = epoch_seconds_sql("{}") + " DIV 60"

MAX_ROWS_PER_FILE = 20_000_000

_REWRITES_DIR = "_rewrites"
_COMMIT_MARKER = "_ADOPTED"
_LAST_REWRITE = "last_rewrite"


class StaleCatalogError(RuntimeError):
    """Raised when partitions were relocated through another catalog, so writes through this one would be lost."""


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key columns and SQL partition expression.

    ``time`` names the timestamp column of a table that is partitioned by UTC day.
    """

    schema: str
    key: tuple[str, ...]
    partition_name: str = "part"
    partition_sql: str = "'all'"
    time: str | None = None
    latest_by: str | None = None
    aggregates: Mapping[str, str] | None = None

    @classmethod
    def daily(cls, schema: str, key: tuple[str, ...], time_col: str) -> TableSpec:
        """Return a spec for a table partitioned by the UTC day of ``time_col``."""
        return cls(schema, key, "day", _DAY_SQL.format(time_col), time_col)

    def folded(self, latest_by: str = BATCH_ID, **aggregates: str) -> TableSpec:
        """Return a merge-on-read version of this spec: a view over an append-only changelog.

        Streams append changes with their ``batch_id`` and never have to rewrite them. The view merges each key's
        changes using the SQL ``aggregates``, and takes other columns from the row with the highest ``latest_by``.
        """
        return replace(
            self,
            schema=f"{self.schema}, {BATCH_ID} bigint",
            latest_by=latest_by,
            aggregates=aggregates,
        )

    def partition(self) -> Column:
        """Return a row's partition value as the string used in directory names."""
        return expr(f"CAST({self.partition_sql} AS STRING)")

    def layout(self) -> dict[str, str]:
        """Map each storage-only column to its SQL expression, with the partition column last."""
        minute_exprs = (
            {EPOCH_MINUTE: _MINUTE_SQL.format(self.time)} if self.time else {}
        )
        return {**minute_exprs, self.partition_name: self.partition_sql}

    def time_columns(self) -> dict[str, str]:
        """Map each time filter column of a daily table to the SQL template that derives it from a timestamp."""
        return {
            self.partition_name: _DAY_SQL,
            EPOCH_MINUTE: _MINUTE_SQL,
            self.time: "{}",
        }


class Table:
    """A table or view registered in the catalog as ``name``, with its data files under ``path``."""

    def __init__(
        self, spark: SparkSession, name: str, path: str, spec: TableSpec
    ) -> None:
        self.spark = spark
        self.name = name
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self._stored = f"{name}_changes" if spec.latest_by else name
        self._folder = Folder(spark, path)
        self.path = self._folder.url()

    def create(self) -> Table:
        """Create the table if it does not exist, recovering any partitions written through another catalog."""
        spec = self.spec
        if self.spark.catalog.tableExists(self.name):
            return self
        layout_ddl = (
            f"{EPOCH_MINUTE} bigint, day date"
            if spec.time
            else f"{spec.partition_name} string"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._stored} ({spec.schema}, {layout_ddl}) USING parquet "
            f"PARTITIONED BY ({spec.partition_name}) OPTIONS (maxRecordsPerFile {MAX_ROWS_PER_FILE}) "
            f"LOCATION {quote_sql_string(self.path)}"
        )
        self._locate(
            {
                partition: locations[-1]
                for partition, locations in self._folders().items()
            }
        )
        if rewrites := self._rewrites():
            self.set_property(_LAST_REWRITE, rewrites[-1])
        if spec.latest_by:
            merge_exprs = {
                name: f"max_by({name}, {spec.latest_by})" for name in self.schema.names
            }
            merge_exprs |= {
                **spec.aggregates,
                **{name: name for name in (*spec.key, *spec.layout())},
            }
            select_list = ", ".join(
                f"{sql} AS {name}" for name, sql in merge_exprs.items()
            )
            view_sql = f"SELECT {select_list} FROM {self._stored} GROUP BY ALL"
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {view_sql}")
        return self

    def relation(self) -> DataFrame:
        """Return the catalog table or view, including storage-only columns."""
        return self.spark.table(self.name)

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Read the rows matching ``condition``, excluding storage-only columns."""
        return self.relation().filter(condition).drop(*self.spec.layout(), BATCH_ID)

    def read_since(self, start: datetime) -> DataFrame:
        """Read a daily table's rows at or after ``start``. Earlier partitions are pruned without being listed."""
        predicates = (
            f"{name} >= {sql.format(literal_sql(start))}"
            for name, sql in self.spec.time_columns().items()
        )
        return self.read(" AND ".join(predicates))

    def near(self, spans: Spans, margin: timedelta = timedelta(0)) -> Column:
        """Build a filter that prunes daily partitions and row groups more than ``margin`` outside ``spans``."""
        return reduce(
            and_,
            (
                time_span_filter(name, spans, margin, sql)
                for name, sql in self.spec.time_columns().items()
            ),
        )

    def among(self, partitions: Iterable[str]) -> Column:
        """Build a filter that selects the given partitions."""
        return col(self.spec.partition_name).cast("string").isin(list(partitions))

    def partitions(self) -> list[str]:
        """List the partition values registered in the catalog."""
        return [
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self._stored}").collect()
        ]

    def get_property(self, name: str) -> str | None:
        """Return a table property, or ``None`` if it is not set."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._stored}").collect()).get(
            name
        )

    def set_property(self, name: str, value: object) -> None:
        """Set a table property."""
        self.spark.sql(
            f"ALTER TABLE {self._stored} SET TBLPROPERTIES ({quote_sql_string(name)} = {quote_sql_string(str(value))})"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, projected to the table schema, without checking for existing keys."""
        self._check_catalog()
        try:
            self._laid_out(df).write.insertInto(self._stored)
        finally:
            # A micro-batch runs in its own session, and Spark refreshes the table only in the writing session.
            self.spark.catalog.refreshTable(self._stored)

    def stage(self, df: DataFrame) -> str:
        """Write the table's columns of ``df`` to a new staging directory, invisible to readers, and return its path."""
        staging_path = f"{self.path}/{_REWRITES_DIR}/{generate_folder_name()}"
        writer = self._laid_out(df).write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        writer.partitionBy(self.spec.partition_name).parquet(staging_path)
        return staging_path

    def adopt(self, staging_path: str, emptied: Iterable[str] = ()) -> None:
        """Commit the partitions in ``staging_path`` one at a time, truncating any in ``emptied`` that were not staged."""
        self._check_catalog()
        folder = Folder(self.spark, staging_path)
        for partition in emptied:
            folder.create(f"{self.spec.partition_name}={partition}")
        self._locate(
            {
                entry.partition("=")[2]: f"{staging_path}/{entry}"
                for entry in folder.names()
            }
        )
        self.set_property(_LAST_REWRITE, staging_path.rpartition("/")[2])
        folder.touch(_COMMIT_MARKER)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.adopt(self.stage(df), emptied=self.partitions())

    def superseded(self, min_age: timedelta = DAY) -> list[str]:
        """List the partition directories replaced at least ``min_age`` ago, for a retention policy to delete."""
        return sorted(
            path
            for locations in self._folders(get_sortable_timestamp(min_age)).values()
            for path in locations[:-1]
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema, add the storage-only columns and cluster it for writing.

        Rebalancing avoids small files, and sorting by hour and key enables data skipping on either.
        """
        spec = self.spec
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        ]
        return (
            df.selectExpr(
                *cast_exprs,
                *(f"{sql} AS {name}" for name, sql in spec.layout().items()),
            )
            .hint("rebalance", spec.partition_name)
            .sortWithinPartitions(
                spec.partition_name,
                *([hour(spec.time)] if spec.time else []),
                *spec.key,
            )
        )

    def _locate(self, locations: Mapping[str, str]) -> None:
        existing = set(self.partitions()) if locations else set()
        clauses = {
            value: f"PARTITION ({self.spec.partition_name} = {quote_sql_string(value)})"
            for value in locations
        }
        if add_clauses := [
            f"{clauses[value]} LOCATION {quote_sql_string(locations[value])}"
            for value in locations.keys() - existing
        ]:
            self.spark.sql(f"ALTER TABLE {self._stored} ADD {' '.join(add_clauses)}")
        for value in sorted(locations.keys() & existing):
            self.spark.sql(
                f"ALTER TABLE {self._stored} {clauses[value]} SET LOCATION {quote_sql_string(locations[value])}"
            )

    def _rewrites(self, after: str = "") -> list[str]:
        """List the names of the committed rewrite directories, oldest first."""
        names = (name for name in self._folder.names(_REWRITES_DIR) if name > after)
        return [
            name
            for name in names
            if self._folder.exists(f"{_REWRITES_DIR}/{name}/{_COMMIT_MARKER}")
        ]

    def _check_catalog(self) -> None:
        if self._folder.exists(_REWRITES_DIR) and self._rewrites(
            after=self.get_property(_LAST_REWRITE) or ""
        ):
            raise StaleCatalogError(
                f"{self.name} was rewritten through another catalog; restart or share a metastore"
            )

    def _folders(self, before: str = "~") -> dict[str, list[str]]:
        """Return each partition's location history up to the timestamp ``before``, oldest first."""
        locations = {}
        for parent in [
            "",
            *(f"{_REWRITES_DIR}/{name}/" for name in self._rewrites() if name < before),
        ]:
            for entry in self._folder.names(parent):
                locations.setdefault(entry.partition("=")[2], []).append(
                    f"{self.path}/{parent}{entry}"
                )
        return locations
