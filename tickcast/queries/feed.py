"""Batch ingestion and data quality audits of the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.analytics import feed_audit
from tickcast.operators.feed import flatten_tickers
from tickcast.plans.ingest import backfill, quarantine
from tickcast.queries.defaults import create_scratch_store
from tickcast.queries.sql_parts import (
    ELEMENTS,
    DEDUPLICATED_TICKS,
    TICKERS,
    TRACKED_TICKERS,
    VALID_TICKERS,
    parse_wire_decimal,
    parse_wire_integer,
    parse_wire_timestamp,
)
from tickcast.sources.keyed import load
from tickcast.sources.landing import write_frames
from tickcast.sources.scratch import materialize
from tickcast.sources.snapshot import Snapshot


def tick_ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed as text files, load them into the tick table, and return the inserted ticks."""
    data = Snapshot(spark, data_dir)
    store = create_scratch_store(spark, "backfill")
    write_frames(data.frames, store.path("landing"))
    return backfill(
        store.path("landing"),
        data.symbols,
        load(store.ticks, data.ticks),
        store.rejects,
    )


TICK_INGEST_BACKFILL_SQL = f"SELECT * FROM {DEDUPLICATED_TICKS} ANTI JOIN coin_ticks USING (symbol, event_time)"


def frame_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each frame is a valid JSON array, and count its elements, objects and tracked tickers."""
    data = Snapshot(spark, data_dir)
    return feed_audit.classify_frames(data.frames, data.symbols)


FRAME_CLASSIFICATION_SQL = f"""
SELECT frame_id, document IS NOT NULL AS is_json, coalesce(json_type(document) = 'ARRAY', false) AS is_array,
       (SELECT count(*) FROM {ELEMENTS} WHERE frame_id = f.frame_id) AS elements,
       (SELECT count(*) FROM {TICKERS} WHERE frame_id = f.frame_id) AS objects,
       (SELECT count(*) FROM {TICKERS} JOIN tracked_symbols USING (symbol) WHERE frame_id = f.frame_id) AS tracked
FROM (SELECT DISTINCT frame_id, CASE WHEN json_valid(payload) THEN payload END AS document FROM ticker_frames) f
"""


def ticker_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the feed into typed rows with all 23 ticker fields, including untracked symbols."""
    return flatten_tickers(Snapshot(spark, data_dir).frames).drop("received_at")


TICKER_FLATTEN_SQL = f"""
SELECT frame_id, element_index, item ->> '$.e' AS event_type, {parse_wire_timestamp("E")} AS event_time, item ->> '$.s' AS symbol,
       {parse_wire_decimal("p")} AS price_change, {parse_wire_decimal("P", "DECIMAL(9, 4)")} AS price_change_percent,
       {parse_wire_decimal("w")} AS weighted_price, {parse_wire_decimal("x")} AS first_price, {parse_wire_decimal("c")} AS price,
       {parse_wire_decimal("Q")} AS last_quantity, {parse_wire_decimal("b")} AS bid_price, {parse_wire_decimal("B")} AS bid_quantity,
       {parse_wire_decimal("a")} AS ask_price, {parse_wire_decimal("A")} AS ask_quantity, {parse_wire_decimal("o")} AS open_price,
       {parse_wire_decimal("h")} AS high, {parse_wire_decimal("l")} AS low, {parse_wire_decimal("v")} AS volume,
       {parse_wire_decimal("q")} AS quote_volume, {parse_wire_timestamp("O")} AS open_time, {parse_wire_timestamp("C")} AS close_time,
       {parse_wire_integer("F")} AS first_trade_id, {parse_wire_integer("L")} AS last_trade_id, {parse_wire_integer("n")} AS trade_count
FROM {TICKERS}
"""


def ticker_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid tickers of tracked symbols, and return each with the field that failed validation."""
    data = Snapshot(spark, data_dir)
    rejected = quarantine(
        data.frames, data.symbols, create_scratch_store(spark, "quarantine").rejects
    )
    return rejected.select("frame_id", "element_index", "symbol", "bad_field", "reason")


TICKER_REJECTS_SQL = f"""
SELECT frame_id, element_index, symbol, bad_field,
       bad_field || ' is ' || CASE WHEN (item ->> ('$.' || bad_field)) IS NULL THEN 'missing or null'
                                   WHEN bad_field = 'E' THEN 'not whole epoch milliseconds before year 10000'
                                   ELSE 'not a finite number that fits its column' END AS reason
FROM (SELECT frame_id, element_index,
             CASE WHEN event_time IS NULL THEN 'E' WHEN price IS NULL THEN 'c' WHEN price_change IS NULL THEN 'p'
                  WHEN price_change_percent IS NULL THEN 'P' WHEN high IS NULL THEN 'h' WHEN low IS NULL THEN 'l'
                  WHEN volume IS NULL THEN 'v' END AS bad_field
      FROM {TRACKED_TICKERS})
JOIN {TICKERS} USING (frame_id, element_index) WHERE bad_field IS NOT NULL
"""


def untracked_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that appear in the feed but are not on the allow-list."""
    data = Snapshot(spark, data_dir)
    return feed_audit.untracked_symbols(data.frames, data.symbols)


UNTRACKED_SYMBOLS_SQL = f"""
SELECT symbol, count(*) AS tickers, count(DISTINCT frame_id) AS frames, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM {TICKERS} ANTI JOIN tracked_symbols USING (symbol) WHERE symbol IS NOT NULL GROUP BY symbol
"""


def tick_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate tick keys, counting the rows dropped by first-write-wins and those with a conflicting price."""
    data = Snapshot(spark, data_dir)
    candidate_prices = materialize(
        feed_audit.count_candidate_prices(data.frames, data.symbols), "offers"
    )
    return feed_audit.find_key_conflicts(candidate_prices, data.ticks)


TICK_KEY_CONFLICTS_SQL = f"""
SELECT symbol, event_time, already_stored, offers[1] AS kept_price, len(offers) - 1 AS discarded,
       len([offer FOR offer IN offers IF offer != offers[1]]) AS conflicting
FROM (SELECT symbol, event_time, bool_or(frame_id IS NULL) AS already_stored,
             list(price ORDER BY frame_id NULLS FIRST, element_index) AS offers
      FROM (SELECT * FROM {VALID_TICKERS} UNION ALL BY NAME SELECT * FROM coin_ticks)
      GROUP BY ALL HAVING count(*) > 1)
"""
