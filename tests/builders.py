"""Test data builders. All symbols and prices in the tests are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickcast import schemas
from tickcast.functions.times import EPOCH, HOUR, MILLISECOND
from tickcast.queries.defaults import NOW

EXPORT_SCHEMAS = {
    "tracked_symbols": schemas.SYMBOLS_SCHEMA,
    "ticker_frames": schemas.FRAMES_SCHEMA,
    "coin_ticks": schemas.TICKS_SCHEMA,
    "coin_forecasts": schemas.FORECASTS_SCHEMA,
    "pending_forecasts": schemas.MODEL_OUTPUT_SCHEMA,
    "forecast_requests": schemas.REQUESTS_SCHEMA,
}

ABSENT = object()


def at(**offset: float) -> datetime:
    return NOW + timedelta(**offset)


def dec(value: float | str | None) -> Decimal | None:
    return (
        None
        if value is None
        else Decimal(f"{value:.8f}" if isinstance(value, float) else value)
    )


def symbol(name: str, priority: bool = False) -> dict:
    return {"symbol": name, "is_priority": priority}


def make_tick(
    name: str, time: datetime, price: float | str, **extra_fields: object
) -> dict:
    return {"symbol": name, "event_time": time, "price": dec(price), **extra_fields}


def make_ticks(
    name: str,
    step: timedelta,
    count: int,
    price: Callable[[int], float],
    end_time: datetime,
) -> list[dict]:
    return [
        make_tick(name, end_time - step * (count - 1 - index), price(index))
        for index in range(count)
    ]


def make_hourly_ticks(
    name: str, count: int, price: Callable[[int], float]
) -> list[dict]:
    """Build one tick for each of the last ``count`` clock hours before ``NOW``."""
    return make_ticks(name, HOUR, count, price, at(minutes=-30))


def line_and_wave(hour: int) -> float:
    return 100 + 0.05 * hour + 3 * math.sin(2 * math.pi * hour / 24)


def forecast(
    forecast_id: int,
    name: str,
    time: datetime,
    price: float | str,
    lower: float | str | None = None,
    upper: float | str | None = None,
    created: datetime | None = None,
) -> dict:
    return {
        "id": forecast_id,
        "symbol": name,
        "forecast_time": time,
        "predicted_price": dec(price),
        "lower_bound": dec(lower),
        "upper_bound": dec(upper),
        "created_at": created,
    }


def write(
    write_id: int,
    run_id: int,
    name: str | None,
    time: datetime | None,
    yhat: float | None,
    **extra_fields,
) -> dict:
    metadata = {
        "write_id": write_id,
        "run_id": run_id,
        "created_at": at(seconds=write_id % 1000),
    }
    return {**metadata, "symbol": name, "ds": time, "yhat": yhat, **extra_fields}


def make_request(request_id: int, name: str, **parameters: str) -> dict:
    return {"request_id": request_id, "requested_at": NOW, "symbol": name, **parameters}


def to_epoch_millis(time: datetime) -> int:
    return (time - EPOCH) // MILLISECOND


def make_ticker(
    name: object, time: datetime = NOW, price: object = "1.5", **overrides: object
) -> dict:
    """Build a valid ticker and apply ``overrides``, keyed by wire-format field name. ``ABSENT`` omits a field."""
    fields = {
        "e": "dayTicker",
        "E": to_epoch_millis(time),
        "s": name,
        "c": price,
        "C": 7,
        "p": "0.25",
        "P": "2.5",
    }
    fields |= {"h": "3", "l": "1", "L": 9, "v": "100", **overrides}
    return {key: value for key, value in fields.items() if value is not ABSENT}


def make_frame(
    frame_id: int, payload: list | str | None, received_at: datetime = NOW
) -> dict:
    text = json.dumps(payload) if isinstance(payload, list) else payload
    return {"frame_id": frame_id, "received_at": received_at, "payload": text}


def _to_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def table(schema: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows), schema)


def make_symbols_df(*names: str) -> DataFrame:
    return table(schemas.SYMBOLS_SCHEMA, map(symbol, names))


def export_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every export table as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in EXPORT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
