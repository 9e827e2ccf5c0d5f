"""Parse raw feed frames into typed ticks. Decoding and validation support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from tickcast.functions import json_text
from tickcast.functions.parsing import parse_decimal, parse_epoch_millis, parse_integer
from tickcast.functions.times import EPOCH, literal_sql
from tickcast.operators.columns import with_costly_columns
from tickcast.operators.keys import first_per_key
from tickcast.operators.symbols import semi_join_symbols
from tickcast.schemas import PERCENT_TYPE, PRICE_TYPE, TIMESTAMP_TYPE
from tickcast.sources.scratch import materialize

cloudpickle.register_pickle_by_value(json_text)


class WireField(NamedTuple):
    """Mapping from a ticker's JSON key to its output column name and data type."""

    key: str
    name: str
    data_type: str

    def parse(self, text: str) -> Column:
        """Parse the SQL expression ``text`` as this field's data type, returning null for invalid values."""
        if self.data_type == "string":
            return expr(text)
        if self.data_type == "bigint":
            return parse_integer(text)
        if self.data_type == TIMESTAMP_TYPE:
            return parse_epoch_millis(text)
        return parse_decimal(text, self.data_type)


# The keys of the exchange's 24-hour ticker, in wire order. Keys are case-sensitive.
WIRE_FIELDS = (
    WireField("e", "event_type", "string"),
    WireField("E", "event_time", TIMESTAMP_TYPE),
    WireField("s", "symbol", "string"),
    WireField("p", "price_change", PRICE_TYPE),
    WireField("P", "price_change_percent", PERCENT_TYPE),
    WireField("w", "weighted_price", PRICE_TYPE),
    WireField("x", "first_price", PRICE_TYPE),
    WireField("c", "price", PRICE_TYPE),
    WireField("Q", "last_quantity", PRICE_TYPE),
    WireField("b", "bid_price", PRICE_TYPE),
    WireField("B", "bid_quantity", PRICE_TYPE),
    WireField("a", "ask_price", PRICE_TYPE),
    WireField("A", "ask_quantity", PRICE_TYPE),
    WireField("o", "open_price", PRICE_TYPE),
    WireField("h", "high", PRICE_TYPE),
    WireField("l", "low", PRICE_TYPE),
    WireField("v", "volume", PRICE_TYPE),
    WireField("q", "quote_volume", PRICE_TYPE),
    WireField("O", "open_time", TIMESTAMP_TYPE),
    WireField("C", "close_time", TIMESTAMP_TYPE),
    WireField("F", "first_trade_id", "bigint"),
    WireField("L", "last_trade_id", "bigint"),
    WireField("n", "trade_count", "bigint"),
)

# The keys required to store a ticker, besides its symbol, in validation order.
REQUIRED_KEYS = ("E", "c", "p", "P", "h", "l", "v")
TICK_FIELDS = tuple(
    field for key in REQUIRED_KEYS for field in WIRE_FIELDS if field.key == key
)

TICK_KEY = ("symbol", "event_time")
ARRIVAL_ORDER = ("frame_id", "element_index")

# Unquoted numbers that do not round-trip through Spark's parser: exponents, very long values and all-zero fractions.
_LOSSY_NUMBER_PATTERN = r":\s*+-?+(?:[0-9.]++[eE]|[0-9.]{38}|[0-9]++\.0++(?![0-9]))"


def _split_as_text(payload: Column) -> Column:
    keys = {field.key for field in WIRE_FIELDS}
    ticker_type = pa.struct(
        {"named": pa.bool_(), "fields": pa.string(), "content": pa.string()}
    )
    return_type = pa.struct({"tickers": pa.list_(ticker_type)})

    @arrow_udf(from_arrow_type(return_type))
    def split_frames(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and json_text.split_frame(text, keys) or None
                for text in payloads.to_pylist()
            ],
            return_type,
        )

    return split_frames(payload.cast("binary"))


def decode_frames(frames: DataFrame) -> DataFrame:
    """Parse each payload into ``frame_id, received_at, is_json, elements``. Rows without a frame id are dropped.

    ``elements`` is null for non-arrays. Object elements hold the ``ticker`` and its ``symbol`` if that is a string;
    other elements are null. For duplicate JSON keys, the last value is used.

    Spark's parser stops after the first value and would accept ``[1] junk``. The payload is therefore wrapped in an
    array with its own hash as a sentinel, which is the second item only if the payload is one complete JSON value.
    The parser also rejects a whole frame for one duplicate key or oversized element, and rounds some numbers. Only
    such frames leave the JVM, falling back to a Python UDF that splits them as text.
    """
    is_parsed = "try_variant_get(sealed, '$[1]', 'bigint') <=> seal"
    symbol = "try_variant_get(e, '$.s')"
    variant_elements = f"""transform(try_variant_get(sealed, '$[0]', 'array<variant>'), e -> IF(
        try_cast(e AS STRUCT<s: STRING>) IS NULL, NULL,
        struct(IF(schema_of_variant({symbol}) = 'STRING', CAST({symbol} AS STRING), NULL) AS symbol,
               e AS ticker, CAST(NULL AS STRING) AS text)))"""
    fallback_elements = """transform(cut.tickers, e -> IF(e IS NULL, NULL,
        struct(IF(e.named, get_json_object(e.fields, '$.s'), NULL) AS symbol,
               try_parse_json(e.fields) AS ticker, e.content AS text)))"""
    wrapped = "try_parse_json(concat('[', payload, ',', CAST(seal AS STRING), ']'))"
    return (
        frames.where("frame_id IS NOT NULL")
        .selectExpr("frame_id", "received_at", "payload", "xxhash64(payload) AS seal")
        .transform(
            with_costly_columns,
            expr(
                f"IF(payload RLIKE r'{_LOSSY_NUMBER_PATTERN}', NULL, {wrapped}) AS sealed"
            ),
        )
        .withColumn("cut", _split_as_text(expr(f"IF({is_parsed}, NULL, payload)")))
        .selectExpr(
            "frame_id",
            "received_at",
            f"{is_parsed} OR cut IS NOT NULL AS is_json",
            f"IF({is_parsed}, {variant_elements}, {fallback_elements}) AS elements",
        )
    )


def explode_tickers(frames: DataFrame) -> DataFrame:
    """Explode array payloads into one row per top-level object, with its position, ``symbol`` and ``ticker``."""
    # posexplode_outer stops Spark from inferring a non-empty filter, which would evaluate the elements again.
    return (
        decode_frames(frames)
        .selectExpr(
            "frame_id",
            "received_at",
            "posexplode_outer(elements) AS (element_index, element)",
        )
        .where("element IS NOT NULL")
        .select("frame_id", "received_at", "element_index", "element.*")
    )


def _with_string_fields(tickers: DataFrame, fields: Sequence[WireField]) -> DataFrame:
    """Add ``texts``, the fields as strings. The second cast renames by position, as ``p`` and ``P`` would collide."""
    wire_schema = ", ".join(f"{field.key}: STRING" for field in fields)
    output_schema = ", ".join(f"{field.name}: STRING" for field in fields)
    return tickers.selectExpr(
        "*",
        f"CAST(try_cast(ticker AS STRUCT<{wire_schema}>) AS STRUCT<{output_schema}>) AS texts",
    )


def _parse_fields(fields: Sequence[WireField]) -> list[Column]:
    return [field.parse(f"texts.{field.name}").alias(field.name) for field in fields]


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate by ``frame_id``. Detection reads only ids, so if duplicates are few, only their payloads shuffle."""
    duplicate_ids = materialize(
        frames.groupBy("frame_id").count().where("`count` > 1").drop("count"),
        "repeated-frames",
    )
    deduplicated = frames.join(duplicate_ids, "frame_id", "left_semi").dropDuplicates(
        ["frame_id"]
    )
    return frames.join(duplicate_ids, "frame_id", "left_anti").unionByName(deduplicated)


def flatten_tickers(frames: DataFrame) -> DataFrame:
    """Flatten all symbols' tickers into typed columns with arrival metadata. Invalid values become null."""
    tickers = explode_tickers(deduplicate_frames(frames))
    return _with_string_fields(tickers, WIRE_FIELDS).select(
        *ARRIVAL_ORDER, "received_at", *_parse_fields(WIRE_FIELDS)
    )


def extract_raw_ticks(frames: DataFrame) -> DataFrame:
    """Return the tick columns and feed position of every ticker, without filtering by symbol or validity."""
    tick_columns = (field.name for field in TICK_FIELDS)
    return flatten_tickers(frames).selectExpr(
        "symbol", *tick_columns, "received_at AS ingest_ts", *ARRIVAL_ORDER
    )


def validate_tickers(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Parse the tickers for ``symbols`` into tick columns and validate the required fields.

    Invalid rows also have ``bad_field``, the first failing key, and their JSON ``content``.
    """
    tickers = _with_string_fields(
        semi_join_symbols(explode_tickers(frames), symbols), TICK_FIELDS
    )
    null_checks = " ".join(
        f"WHEN {field.name} IS NULL THEN '{field.key}'" for field in TICK_FIELDS
    )
    return (
        with_costly_columns(tickers, *_parse_fields(TICK_FIELDS))
        .selectExpr("*", f"CASE {null_checks} END AS bad_field")
        .selectExpr(
            "*",
            "IF(bad_field IS NULL, NULL, coalesce(text, CAST(ticker AS STRING))) AS content",
        )
        .drop("ticker", "text", "texts")
    )


def get_valid_tickers(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`validate_tickers`, including duplicates."""
    return validated_df.where("bad_field IS NULL").drop("bad_field", "content")


def get_rejected_tickers(validated_df: DataFrame) -> DataFrame:
    """Return the distinct invalid rows from :func:`validate_tickers` with a rejection ``reason``."""
    reason = """
        CASE WHEN from_json(content, 'map<string,string>')[bad_field] IS NULL THEN 'missing or null'
             WHEN bad_field = 'E' THEN 'not whole epoch milliseconds before year 10000'
             ELSE 'not a finite number that fits its column' END"""
    return (
        validated_df.where("bad_field IS NOT NULL")
        .select(*ARRIVAL_ORDER, "received_at", "symbol", "bad_field", "content")
        .distinct()
        .selectExpr("*", f"concat(bad_field, ' is ', {reason}) AS reason")
    )


def get_malformed_lines(frames: DataFrame) -> DataFrame:
    """Return distinct malformed input lines as rejected records.

    Each uses a hash of its text as the frame id, -1 as the element index and the epoch as the arrival time.
    """
    return (
        frames.where("frame_id IS NULL")
        .distinct()
        .selectExpr(
            "xxhash64(payload) AS frame_id",
            "-1 AS element_index",
            f"{literal_sql(EPOCH)} AS received_at",
            "'the landed line is not a frame with an id and an arrival time' AS reason",
            "payload AS content",
        )
    )


def deduplicate_ticks(validated_df: DataFrame) -> DataFrame:
    """Keep the first valid ticker to arrive per symbol and event time, with its arrival time as ``ingest_ts``."""
    return first_per_key(
        get_valid_tickers(validated_df), TICK_KEY, ARRIVAL_ORDER
    ).selectExpr(
        "symbol", *(field.name for field in TICK_FIELDS), "received_at AS ingest_ts"
    )
