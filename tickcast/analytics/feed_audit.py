"""Audit the raw feed for data that ingest skips: malformed frames, untracked symbols and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, struct

from tickcast.operators import feed
from tickcast.operators.spans import time_span_filter, time_spans


def _explode_frame_symbols(frames: DataFrame) -> DataFrame:
    """Explode frames into one row per object, with its ``symbol`` and the frame-level counts.

    A frame with no objects yields one row with a null symbol. Frames are deduplicated after parsing, so the
    shuffle carries the extracted symbols instead of full payloads.
    """
    return (
        feed.decode_frames(frames)
        .selectExpr(
            "frame_id",
            "received_at",
            "is_json",
            "array_size(elements) AS elements",
            "array_compact(elements).symbol AS symbols",
        )
        .dropDuplicates(["frame_id"])
        .selectExpr("*", "array_size(symbols) AS objects")
        .selectExpr("* EXCEPT (symbols)", "explode_outer(symbols) AS symbol")
    )


def classify_frames(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Flag whether each frame is valid JSON and an array, and count its elements, objects and tracked tickers."""
    return (
        _explode_frame_symbols(frames)
        .join(symbols.selectExpr("symbol", "true AS listed"), "symbol", "left")
        .groupBy("frame_id", "is_json", "elements", "objects")
        .agg(count("listed").alias("tracked"))
        .selectExpr(
            "frame_id",
            "is_json",
            "elements IS NOT NULL AS is_array",
            "coalesce(elements, 0L) AS elements",
            "coalesce(objects, 0L) AS objects",
            "tracked",
        )
    )


def untracked_symbols(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return untracked feed symbols, without normalization, with their counts and first and last seen times."""
    return (
        _explode_frame_symbols(frames)
        .filter("symbol IS NOT NULL")
        .groupBy("frame_id", "received_at", "symbol")
        .agg(expr("count(*) AS tickers"))
        .groupBy("symbol")
        .agg(
            expr("sum(tickers) AS tickers"),
            expr("count(*) AS frames"),
            expr("min(received_at) AS first_seen"),
            expr("max(received_at) AS last_seen"),
        )
        .join(symbols, "symbol", "left_anti")
    )


def count_candidate_prices(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count valid tickers per tick key and price, keeping the earliest ``arrival``."""
    return (
        feed.get_valid_tickers(feed.validate_tickers(frames, symbols))
        .select(*feed.TICK_KEY, "price", struct(*feed.ARRIVAL_ORDER).alias("arrival"))
        .distinct()
        .groupBy(*feed.TICK_KEY, "price")
        .agg(expr("count(*) AS offers"), expr("min(arrival) AS arrival"))
    )


def find_key_conflicts(candidates: DataFrame, ticks: DataFrame) -> DataFrame:
    """Find keys where first-write-wins discards duplicates, and count those that differ from the retained price.

    ``candidates`` comes from :func:`count_candidate_prices`. It is read twice, first to derive the time filter
    for the stored ticks.
    """
    ticks_in_range = ticks.filter(
        time_span_filter("event_time", time_spans(candidates, "event_time"))
    )
    stored_prices = ticks_in_range.selectExpr(*feed.TICK_KEY, "price AS stored_price")
    return (
        candidates.join(stored_prices, list(feed.TICK_KEY), "left")
        .groupBy(*feed.TICK_KEY, "stored_price")
        .agg(
            expr("sum(offers) AS total"),
            expr("sum(IF(price = stored_price, offers, 0)) AS like_stored"),
            expr("min(struct(arrival, price, offers)) AS first"),
        )
        .selectExpr(
            *feed.TICK_KEY,
            "stored_price IS NOT NULL AS already_stored",
            "coalesce(stored_price, first.price) AS kept_price",
            "total - IF(stored_price IS NULL, 1, 0) AS discarded",
            "total - IF(stored_price IS NULL, first.offers, like_stored) AS conflicting",
        )
        .filter("discarded > 0")
    )
