"""Run feed ingestion, scheduled refits and dashboard refreshes concurrently against one store.

Each is a separate streaming query, and each table has a single writer. Refits and refreshes are triggered by the clock
rather than the feed, so they continue if the feed stalls, frames cannot affect their schedule, and a slow refit never
blocks ingestion.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickcast.functions.times import MICROSECOND, floor_time, in_range, wall_clock
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.plans import dashboard, schedule
from tickcast.sources.store import Store
from tickcast.streaming.batches import FLUSH_INTERVAL, start_timer
from tickcast.streaming.ingest import start_ingest


class MarketService:
    """Context manager that runs the three queries against ``store``, fed by the streaming DataFrame ``frames``.

    On startup, it ingests the backlog of frames and then backfills every run due since the last one in the run log.
    If the log is empty, it starts with the current hour's all-symbol run.
    """

    def __init__(
        self,
        frames: DataFrame,
        symbols: DataFrame,
        store: Store,
        interval: timedelta = FLUSH_INTERVAL,
        settings: ModelSettings = DEFAULT_SETTINGS,
        clock: Callable[[], datetime] = wall_clock,
        first_run: datetime | None = None,
    ) -> None:
        self._frames = frames
        self._symbols = symbols
        self._store = store
        self._interval = interval
        self._settings = settings
        self._clock = clock
        self._next_run = first_run
        self._shown: tuple[datetime, datetime] | None = None
        self._running = False
        self._refitting, self._refreshing = Lock(), Lock()
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> MarketService:
        store = self._store
        store.create_timeline()
        self._next_run = self._next_run or self._after_last_run()
        start_ingest_query = partial(
            start_ingest,
            self._frames,
            self._symbols,
            store.ticks,
            store.rejects,
            store.checkpoint("ingest"),
        )
        start_ingest_query(None).awaitTermination()
        self._running = True
        try:
            self.queries.append(start_ingest_query(self._interval))
            self.queries.append(
                start_timer(
                    store.spark, self._refit, store.checkpoint("refit"), self._interval
                )
            )
            self.queries.append(
                start_timer(
                    store.spark,
                    self._refresh,
                    store.checkpoint("dashboard"),
                    self._interval,
                )
            )
        except Exception:
            self.stop()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def stop(self) -> None:
        """Wait for any in-progress refit or refresh, then stop all queries. Re-entering the context resumes them."""
        with self._refitting, self._refreshing:
            self._running = False
        while self.queries:
            self.queries.pop().stop()

    def catch_up(self) -> None:
        """Block until all available frames are ingested, all due runs are complete and the dashboard is refreshed."""
        self.queries[0].processAllAvailable()
        self._refit()
        self._refresh()

    def _after_last_run(self) -> datetime:
        now = self._clock()
        past_runs = self._store.run_log.read(
            in_range("run_time", end=now + MICROSECOND)
        )
        last_run = past_runs.selectExpr("max(run_time)").first()[0]
        return (
            last_run + schedule.PRIORITY_INTERVAL
            if last_run
            else floor_time(now, schedule.ALL_SYMBOLS_INTERVAL)
        )

    def _refit(self) -> None:
        with self._refitting:
            run_time = floor_time(self._clock(), schedule.PRIORITY_INTERVAL)
            if self._running and run_time >= self._next_run:
                schedule.catch_up_store(
                    self._store, self._symbols, self._next_run, run_time, self._settings
                )
                self._next_run = run_time + schedule.PRIORITY_INTERVAL

    def _refresh(self) -> None:
        with self._refreshing:
            refresh_time = floor_time(self._clock(), dashboard.REFRESH_INTERVAL)
            next_run = self._next_run
            if self._running and self._shown != (refresh_time, next_run):
                dashboard.refresh_from_store(
                    self._store, self._store.charts, refresh_time
                )
                self._shown = refresh_time, next_run
