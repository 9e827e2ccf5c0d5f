"""Analyst workflows in Spark SQL: saved summaries and forecast function calls."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickcast.functions.times import DAY, literal_sql
from tickcast.operators.constraints import filter_and_deduplicate
from tickcast.plans import setup, sql
from tickcast.plans.compaction import compact
from tickcast.plans.saving import save_model_output
from tickcast.queries.defaults import NOW, create_scratch_store
from tickcast.queries.listings import PRICE_TIMELINE_SQL
from tickcast.queries.sql_parts import NOW_SQL, LATEST_WRITES
from tickcast.sources.keyed import load
from tickcast.sources.scratch import generate_scratch_path
from tickcast.sources.snapshot import Snapshot

DAILY_SUMMARY_STATEMENT = """
SELECT symbol, data_type, CAST(time AS DATE) AS day, count(*) AS points, min(value) AS min_value,
       max(value) AS max_value, avg(CAST(value AS DOUBLE)) AS avg_value
FROM (SELECT *, coalesce(actual_price, predicted_price) AS value FROM coin_data_with_forecasts)
WHERE time >= :since
GROUP BY ALL
"""

REQUESTED_FORECASTS_STATEMENT = """
SELECT symbol, get_json_object(document, '$.error') AS error,
       CAST(get_json_object(document, '$.forecast[0].time') AS TIMESTAMP_NTZ) AS first_time, document
FROM (SELECT symbol, symbol_forecast(symbol) AS document FROM (SELECT DISTINCT symbol FROM forecast_requests))
"""

BATCH_REPORT_STATEMENT = "SELECT processed_symbols, failed_symbols, forecast_points, report FROM {batch_report}"

SAVED_FORECASTS_STATEMENT = """
SELECT symbol, forecast_time, id, predicted_price, lower_bound, upper_bound, created_at FROM IDENTIFIER(:forecasts)
"""

CONTROL_TOTALS_STATEMENT = """
SELECT :stage AS stage, symbol, data_type, count(*) AS row_count, max(time) AS last_time,
       try_sum(coalesce(actual_price, predicted_price)) AS value_sum
FROM IDENTIFIER(:timeline)
GROUP BY symbol, data_type
"""


def live_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query control totals from a store's timeline view after a load, an append, an upsert and compaction.

    The final totals are read from a second session, using only the view's name.
    """
    data = Snapshot(spark, data_dir)
    store = create_scratch_store(spark, "live-tables")
    timeline = store.create_timeline()
    stage_totals = []

    def record_control_totals(session: SparkSession) -> None:
        totals = session.sql(
            CONTROL_TOTALS_STATEMENT,
            args={"stage": len(stage_totals) + 1, "timeline": timeline},
        )
        path = store.path(f"control_totals/{len(stage_totals) + 1}")
        totals.write.parquet(path)
        stage_totals.append(spark.read.schema(totals.schema).parquet(path))

    initial_load_filter = f"(ingest_ts < {literal_sql(NOW - DAY)}) IS TRUE"
    load(
        store.forecasts,
        filter_and_deduplicate(
            data.forecasts, "forecast_time", setup.REQUIRED_FORECAST_COLUMNS
        ),
    )
    load(
        store.ticks,
        filter_and_deduplicate(
            data.ticks.filter(initial_load_filter),
            "event_time",
            setup.REQUIRED_TICK_COLUMNS,
        ),
    )
    record_control_totals(spark)
    load(
        store.ticks,
        filter_and_deduplicate(
            data.ticks.filter(f"NOT ({initial_load_filter})"),
            "event_time",
            setup.REQUIRED_TICK_COLUMNS,
        ),
    )
    record_control_totals(spark)
    save_model_output(data.model_output, store.forecasts, store.refused_runs)
    record_control_totals(spark)
    compact(store.ticks)
    compact(store.forecasts)
    record_control_totals(spark.newSession())
    return reduce(lambda acc, df: acc.unionByName(df), stage_totals)


LIVE_SQL_TABLES_SQL = f"""
SELECT stage::INT AS stage, symbol, data_type, count(*) AS row_count, max(time) AS last_time, sum(price) AS value_sum
FROM (SELECT unnest(range(IF(ingest_ts < {NOW_SQL} - INTERVAL 1 DAY, 1, 2), 5)) AS stage, symbol,
             'actual' AS data_type, event_time AS time, price
      FROM coin_ticks
      UNION ALL SELECT unnest([1, 2]), symbol, 'forecast', forecast_time, predicted_price FROM coin_forecasts
      UNION ALL SELECT unnest([3, 4]), symbol, 'forecast', forecast_time, coalesce(w.predicted_price, f.predicted_price)
      FROM coin_forecasts f FULL JOIN {LATEST_WRITES} w USING (symbol, forecast_time))
WHERE length(symbol) <= 16 GROUP BY ALL
"""


def sql_saved_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised summary over the combined view, save it as a view and a table, and return the table."""
    data = Snapshot(spark, data_dir)
    sql.register_views(data.ticks, data.forecasts)
    summary = sql.run_statement(
        spark, DAILY_SUMMARY_STATEMENT, {"since": NOW - 7 * DAY}
    )
    sql.save_as_view(summary, "daily_summary")
    return sql.save_as_table(
        summary,
        f"daily_summary_{uuid.uuid4().hex}",
        generate_scratch_path(spark, "summary"),
    )


SQL_SAVED_SUMMARY_SQL = f"""
SELECT symbol, data_type, time::DATE AS day, count(*) AS points, min(price) AS min_value, max(price) AS max_value,
       avg(price) AS avg_value
FROM (SELECT *, IF(data_type = 'actual', actual_price, predicted_price) AS price FROM ({PRICE_TIMELINE_SQL}))
WHERE time >= {NOW_SQL} - INTERVAL 7 DAY GROUP BY ALL
"""


def sql_forecast_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``symbol_forecast`` from SQL for each distinct requested symbol."""
    data = Snapshot(spark, data_dir)
    sql.register_forecast_function(data.ticks, data.symbols, NOW)
    data.requests.createOrReplaceTempView("forecast_requests")
    return sql.run_statement(spark, REQUESTED_FORECASTS_STATEMENT)


def sql_forecast_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each requested symbol from SQL, save the responses, and return the forecast table joined to them."""
    data = Snapshot(spark, data_dir)
    store = create_scratch_store(spark, "sql-save")
    forecasts = load(store.forecasts, data.forecasts)
    responses = sql.save_forecast_responses(
        sql_forecast_function(spark, data_dir), forecasts, NOW
    )
    response_prices = sql.parse_forecast_responses(responses).selectExpr(
        "symbol", "ds AS forecast_time", "yhat AS answered_price"
    )
    stored_forecasts = sql.run_statement(
        spark, SAVED_FORECASTS_STATEMENT, {"forecasts": forecasts.name}
    )
    return stored_forecasts.join(
        response_prices, ["symbol", "forecast_time"], "left"
    ).selectExpr(
        "* EXCEPT (answered_price)",
        "answered_price IS NOT NULL AS saved",
        "answered_price",
    )


def sql_batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger the all-symbol forecast from a SQL statement, save it once, and return its report."""
    data = Snapshot(spark, data_dir)
    store = create_scratch_store(spark, "sql-batch")
    forecasts = load(store.forecasts, data.forecasts)
    batch = sql.BatchForecast(
        data.ticks, data.symbols, forecasts, store.path("reports"), NOW
    )
    return batch.run_statement(BATCH_REPORT_STATEMENT)
