"""Inactivity alerts for tracked symbols that stop appearing in the feed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from threading import Lock

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead
from pyspark.sql.streaming import StreamingQuery

from tickcast.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    bucket_start,
    in_range,
    instant,
    shift_time,
)
from tickcast.operators.feed import explode_tickers
from tickcast.operators.symbols import semi_join_symbols
from tickcast.schemas import TIMESTAMP_TYPE
from tickcast.sources.keyed import insert_new
from tickcast.sources.scratch import cached
from tickcast.sources.store import Store
from tickcast.sources.tables import TableSpec
from tickcast.streaming.batches import record_changes, start_batches, start_timer

INACTIVITY_TIMEOUT = HOUR
CHECK_INTERVAL = MINUTE

INACTIVITY_ALERTS = TableSpec.daily(
    f"symbol string, silent_since {TIMESTAMP_TYPE}, alerted_at {TIMESTAMP_TYPE}, recovered_at {TIMESTAMP_TYPE}",
    ("symbol", "silent_since"),
    "silent_since",
).folded(recovered_at="min(recovered_at)")

LAST_SEEN = TableSpec(
    f"symbol string, heard_at {TIMESTAMP_TYPE}, alerted boolean", ("symbol",)
)

# Future-dated heartbeats are buffered here until the clock reaches their timestamp.
EARLY_HEARTBEATS = TableSpec.daily(
    f"symbol string, heard_at {TIMESTAMP_TYPE}", ("symbol", "heard_at"), "heard_at"
)


class InactivityMonitor:
    """Records an alert when a symbol is inactive for longer than ``timeout`` by ``clock``, and later its recovery.

    Any ticker counts as a heartbeat for its symbol, timestamped with its frame's arrival time. All symbols are
    treated as seen at ``start``, and earlier frames are ignored. Frames must be supplied in arrival order.
    """

    def __init__(
        self,
        store: Store,
        symbols: DataFrame,
        clock: Callable[[], datetime],
        start: datetime,
        timeout: timedelta = INACTIVITY_TIMEOUT,
    ) -> None:
        self._symbols = symbols
        self._clock = clock
        self._start = start
        self._limit = timeout
        self._checking = Lock()
        self._checked_until = start
        self._early = store.table("early_hearings", EARLY_HEARTBEATS)
        self.last_heard = store.table("last_heard", LAST_SEEN)
        self.silences = store.table("silences", INACTIVITY_ALERTS)

    def listen(
        self,
        frames: DataFrame,
        checkpoint: str,
        interval: timedelta | None = CHECK_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that processes heartbeats from the streaming ``frames``."""
        return start_batches(
            frames, lambda batch_df, _: self._hear(batch_df), checkpoint, interval
        )

    def keep_time(
        self, checkpoint: str, interval: timedelta = CHECK_INTERVAL
    ) -> StreamingQuery:
        """Run :meth:`check` every ``interval``, so that alerts are raised even when no frames arrive."""
        return start_timer(self.silences.spark, self.check, checkpoint, interval)

    def check(self) -> None:
        """Record alerts for the symbols that have timed out as of the current clock time."""
        with self._checking:
            self._advance(self._early.read().limit(0), self._clock())

    def alerts(self) -> DataFrame:
        """Return ``symbol, silent_since, alerted_at, recovered_at``, excluding false alerts caused by delayed frames."""
        return self.silences.read("recovered_at IS NULL OR recovered_at > alerted_at")

    def _hear(self, frames: DataFrame) -> None:
        tickers = explode_tickers(frames.filter(in_range("received_at", self._start)))
        heartbeats = semi_join_symbols(
            tickers.selectExpr("symbol", "received_at AS heard_at").distinct(),
            self._symbols,
        )
        with self._checking, cached(heartbeats):
            now = self._clock()
            insert_new(
                self._early, heartbeats.filter(in_range("heard_at", now + MICROSECOND))
            )
            self._advance(heartbeats, now)

    def _stretches(self, heartbeats: DataFrame, now: datetime) -> DataFrame:
        """Return candidate inactivity gaps between heartbeats, starting from each symbol's last recorded one."""
        last_seen = self._symbols.select("symbol").join(
            self.last_heard.read(), "symbol", "left"
        )
        last_seen = last_seen.select(
            "symbol",
            coalesce("heard_at", instant(self._start)).alias("known_at"),
            "alerted",
        )
        # A gap within a timeout-sized bucket cannot exceed the timeout, so only its first and last heartbeats matter.
        buckets = (
            heartbeats.unionByName(self._early.read_since(self._checked_until))
            .join(last_seen, "symbol")
            .filter(
                (col("heard_at") > col("known_at"))
                & in_range("heard_at", end=now + MICROSECOND)
            )
            .groupBy("symbol", bucket_start("heard_at", self._limit).alias("cell"))
            .agg(
                F.min("heard_at").alias("first"),
                F.max("heard_at").alias("silent_since"),
            )
        )
        activity = last_seen.withColumnRenamed("known_at", "silent_since").unionByName(
            buckets, allowMissingColumns=True
        )
        return (
            activity.withColumn(
                "recovered_at",
                lead("first").over(
                    Window.partitionBy("symbol").orderBy("silent_since")
                ),
            )
            .withColumn("alerted_at", shift_time("silent_since", self._limit))
            .withColumn(
                "overdue", coalesce("recovered_at", instant(now)) > col("alerted_at")
            )
            .fillna(False, ["alerted"])
        )

    def _advance(self, heartbeats: DataFrame, now: datetime) -> None:
        with cached(self._stretches(heartbeats, now)) as gaps:
            record_changes(
                self.silences,
                gaps.filter("IF(alerted, recovered_at IS NOT NULL, overdue)"),
                batch_id=0,
            )
            open_gaps = gaps.filter("recovered_at IS NULL")
            self.last_heard.replace(
                open_gaps.selectExpr(
                    "symbol", "silent_since AS heard_at", "overdue AS alerted"
                )
            )
        self._checked_until = now
