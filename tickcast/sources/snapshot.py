"""Read Parquet exports of the market tables with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickcast import schemas


@dataclass(frozen=True)
class Snapshot:
    """Reader for the exports in ``folder``, each a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def symbols(self) -> DataFrame:
        """The trading pairs to ingest and forecast."""
        return self._read("tracked_symbols", schemas.SYMBOLS_SCHEMA)

    @property
    def frames(self) -> DataFrame:
        """Raw feed messages that have not been ingested yet."""
        return self._read("ticker_frames", schemas.FRAMES_SCHEMA)

    @property
    def ticks(self) -> DataFrame:
        """Stored price snapshots."""
        return self._read("coin_ticks", schemas.TICKS_SCHEMA)

    @property
    def forecasts(self) -> DataFrame:
        """Stored predictions."""
        return self._read("coin_forecasts", schemas.FORECASTS_SCHEMA)

    @property
    def model_output(self) -> DataFrame:
        """Model runs waiting to be saved."""
        return self._read("pending_forecasts", schemas.MODEL_OUTPUT_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """Raw on-demand forecast requests, as entered by the user."""
        return self._read("forecast_requests", schemas.REQUESTS_SCHEMA)
