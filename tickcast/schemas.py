"""DDL schemas for the inputs and the two main tables. All timestamps are timezone-naive and represent UTC."""

PRICE_TYPE = "decimal(38,8)"
PERCENT_TYPE = "decimal(9,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

MAX_SYMBOL_LENGTH = 16

SYMBOLS_SCHEMA = "symbol string, is_priority boolean"

FRAMES_SCHEMA = f"frame_id bigint, received_at {TIMESTAMP_TYPE}, payload string"

TICKS_SCHEMA = (
    f"symbol string, event_time {TIMESTAMP_TYPE}, price {PRICE_TYPE}, price_change {PRICE_TYPE}, price_change_percent {PERCENT_TYPE}, "
    f"high {PRICE_TYPE}, low {PRICE_TYPE}, volume {PRICE_TYPE}, ingest_ts {TIMESTAMP_TYPE}"
)

FORECASTS_SCHEMA = (
    f"id bigint, symbol string, forecast_time {TIMESTAMP_TYPE}, predicted_price {PRICE_TYPE}, lower_bound {PRICE_TYPE}, "
    f"upper_bound {PRICE_TYPE}, created_at {TIMESTAMP_TYPE}"
)

MODEL_OUTPUT_SCHEMA = (
    f"write_id bigint, run_id bigint, symbol string, period_unit string, training_days int, ds {TIMESTAMP_TYPE}, "
    f"yhat double, yhat_lower double, yhat_upper double, created_at {TIMESTAMP_TYPE}"
)

REQUESTS_SCHEMA = (
    f"request_id bigint, requested_at {TIMESTAMP_TYPE}, symbol string, days string, periods string, granularity string, "
    "hours string"
)

FORECAST_POINTS_TYPE = "array<struct<time:string,predicted_price:double,lower_bound:double,upper_bound:double>>"
