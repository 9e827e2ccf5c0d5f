"""DuckDB SQL fragments shared by the reference queries."""

from tickcast.queries.defaults import NOW

NOW_SQL = f"TIMESTAMP '{NOW}'"


def sentiment_label(
    predicted: str,
    price: str,
    bullish: str = "BULLISH",
    bearish: str = "BEARISH",
    neutral: str = "NEUTRAL",
) -> str:
    """Return SQL that labels a prediction as bullish, bearish or neutral relative to a price."""
    return f"CASE WHEN {predicted} > {price} THEN '{bullish}' WHEN {predicted} < {price} THEN '{bearish}' ELSE '{neutral}' END"


def to_scaled_integer(price: str) -> str:
    """Return SQL that converts a price to an exact integer in units of 1e-8."""
    return f"replace(({price})::VARCHAR, '.', '')::HUGEINT"


def change_percent(predicted: str, price: str) -> str:
    """Return SQL for the percent change, rounded half away from zero to 2 places using integer arithmetic."""
    delta = to_scaled_integer(f"{predicted} - {price}")
    base = f"nullif({to_scaled_integer(price)}, 0)"
    return f"(sign({delta}) * sign({base}) * ((abs({delta}) * 20000 + abs({base})) // (2 * abs({base}))))::DOUBLE / 100"


def round_half_up(value: str, places: int = 2) -> str:
    """Return SQL that rounds a double half away from zero."""
    return f"round(({value})::DECIMAL(38, 11), {places})::DOUBLE"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


NEAREST_MINUTE = """make_timestamp(60000000 * (epoch_us(event_time) // 60000000
    + (epoch_us(event_time) % 60000000 + epoch_us(event_time) // 60000000 % 2 > 30000000)::BIGINT))"""


def join_forecasts_to_ticks(tolerance_seconds: int) -> str:
    """Return a subquery joining forecasts to ticks of the same symbol less than ``tolerance_seconds`` apart."""
    return f"""(
    SELECT f.*, event_time, price,
           abs(predicted_price - price)::DOUBLE / nullif(price, 0)::DOUBLE * 100 AS error,
           coalesce(price BETWEEN lower_bound AND upper_bound, false) AS inside
    FROM coin_forecasts f JOIN coin_ticks t
      ON f.symbol = t.symbol AND abs({seconds("event_time", "forecast_time")}) < {tolerance_seconds})"""


OUTLOOK = f"""(
    SELECT t.*, forecast_time, predicted_price, lower_bound, upper_bound
    FROM (SELECT DISTINCT ON (symbol) * FROM coin_ticks ORDER BY symbol, event_time DESC) t
    LEFT JOIN (SELECT DISTINCT ON (symbol) * FROM coin_forecasts WHERE forecast_time >= {NOW_SQL}
               ORDER BY symbol, forecast_time) f USING (symbol))"""

HOURLY_POINTS = f"""(
    SELECT symbol, date_trunc('hour', event_time) AS ds, avg(price) AS y
    FROM coin_ticks WHERE event_time >= {NOW_SQL} - INTERVAL 30 DAY GROUP BY ALL)"""

ELEMENTS = """(
    SELECT frame_id, received_at, (generate_subscripts(items, 1) - 1)::INT AS element_index, unnest(items) AS item
    FROM (SELECT DISTINCT frame_id, received_at,
                 json_extract(CASE WHEN json_valid(payload) THEN payload END, '$[*]') AS items
          FROM ticker_frames))"""

TICKERS = f"""(
    SELECT *, CASE WHEN json_type(item, '$.s') = 'VARCHAR' THEN item ->> '$.s' END AS symbol
    FROM {ELEMENTS} WHERE json_type(item) = 'OBJECT')"""


def try_cast_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that strictly parses a string as an integer, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_wire_integer(key: str) -> str:
    """Return SQL that parses a ticker field as an integer, yielding null if invalid."""
    return try_cast_integer(f"(item ->> '$.{key}')")


def parse_wire_timestamp(key: str) -> str:
    """Return SQL that parses an epoch-millisecond ticker field as a timestamp, yielding null if invalid."""
    millis = parse_wire_integer(key)
    return f"epoch_ms(CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN {millis} END)"


def parse_wire_decimal(key: str, data_type: str = "DECIMAL(38, 8)") -> str:
    """Return SQL that parses a ticker field as a decimal, yielding null if invalid."""
    expr = f"(item ->> '$.{key}')"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


TRACKED_TICKERS = f"""(
    SELECT frame_id, element_index, symbol, {parse_wire_timestamp("E")} AS event_time, {parse_wire_decimal("c")} AS price,
           {parse_wire_decimal("p")} AS price_change, {parse_wire_decimal("P", "DECIMAL(9, 4)")} AS price_change_percent,
           {parse_wire_decimal("h")} AS high, {parse_wire_decimal("l")} AS low, {parse_wire_decimal("v")} AS volume,
           received_at AS ingest_ts
    FROM {TICKERS} SEMI JOIN tracked_symbols USING (symbol))"""

VALID_TICKERS = f"(SELECT * FROM {TRACKED_TICKERS} WHERE COLUMNS(*) IS NOT NULL)"

DEDUPLICATED_TICKS = f"""(
    SELECT * EXCLUDE (frame_id, element_index) FROM {VALID_TICKERS}
    QUALIFY row_number() OVER (PARTITION BY symbol, event_time ORDER BY frame_id, element_index) = 1)"""

VALIDATED_WRITES = """(
    SELECT DISTINCT *,
           symbol IS NULL OR ds IS NULL OR yhat IS NULL AS missing_value,
           coalesce(length(symbol) > 16, false) AS symbol_too_long,
           len([x FOR x IN [yhat, yhat_lower, yhat_upper] IF isnan(x) OR abs(x) >= 1e30]) > 0 AS bad_number
    FROM pending_forecasts)"""

LATEST_WRITES = f"""(
    SELECT symbol, ds AS forecast_time, write_id,
           TRY_CAST(yhat::VARCHAR AS DECIMAL(38, 8)) AS predicted_price,
           TRY_CAST(yhat_lower::VARCHAR AS DECIMAL(38, 8)) AS lower_bound,
           TRY_CAST(yhat_upper::VARCHAR AS DECIMAL(38, 8)) AS upper_bound, created_at
    FROM pending_forecasts
    WHERE run_id NOT IN (SELECT run_id FROM {VALIDATED_WRITES} WHERE missing_value OR symbol_too_long OR bad_number)
    QUALIFY row_number() OVER (PARTITION BY symbol, ds ORDER BY write_id DESC) = 1)"""
