"""Run the jobs from a shell or an orchestrator. Times are ISO 8601 and mean UTC unless they name a zone."""

from __future__ import annotations

import argparse
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickcast import schemas
from tickcast.functions.times import (
    HOUR,
    MINUTE,
    UNITS,
    as_utc,
    format_partition_date,
    wall_clock,
)
from tickcast.model.settings import DEFAULT_SETTINGS, ModelSettings
from tickcast.operators.requests import history_start, resolve_requests
from tickcast.plans import (
    compaction,
    dashboard,
    forecasting,
    ingest,
    on_demand,
    saving,
    schedule,
    setup,
    sql,
)
from tickcast.queries.catalog import QUERIES
from tickcast.rules import HOURLY_LOOKBACK
from tickcast.session import build_session
from tickcast.sources.database import Database, read_recent_ticks
from tickcast.sources.landing import stream_frames
from tickcast.sources.snapshot import Snapshot
from tickcast.sources.store import Store
from tickcast.streaming.ingest import start_ingest
from tickcast.streaming.service import MarketService
from tickcast.streaming.silence import InactivityMonitor

PASSWORD_ENV_VAR = "TICKCAST_DATABASE_PASSWORD"

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _parse_time(text: str) -> datetime:
    return wall_clock() if text == "now" else as_utc(datetime.fromisoformat(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


MODEL_SETTINGS = (
    "changepoint_prior_scale",
    "seasonality_prior_scale",
    "interval_width",
    "min_cycles",
)
MODEL_OPTIONS = {
    f"--{name.replace('_', '-')}": {
        "type": float,
        "default": getattr(DEFAULT_SETTINGS, name),
        "help": "(%(default)s)",
    }
    for name in MODEL_SETTINGS
}

OPTIONS = {
    "--store": {"required": True, "help": "folder that holds the tables"},
    "--database": {
        "help": "catalog database of the store's tables (named after a hash of the folder)"
    },
    "--symbols": {"required": True, "help": "Parquet table of symbol and is_priority"},
    "--exports": {"required": True, "help": "folder of exported tables"},
    "--landing": {"required": True, "help": "folder of landed feed files"},
    "--requests": {"required": True, "help": "Parquet table of forecast requests"},
    "--model-output": {"required": True, "help": "Parquet table of model runs"},
    "--ticks": {"required": True, "help": "Parquet table of ticks"},
    "--clock": {
        "type": _parse_time,
        "help": "hold the clock at this instant, to replay a recorded feed",
    },
    "--limit-minutes": {
        "type": float,
        "default": 60,
        "help": "longest silence without an alert (%(default)s)",
    },
    "--save": {
        "metavar": "COLUMN",
        "help": "save the answers of symbol_forecast() in this column of the result",
    },
    "--now": {
        "type": _parse_time,
        "default": "now",
        "help": "the instant to work from (%(default)s)",
    },
    "--start": {
        "type": _parse_time,
        "required": True,
        "help": "where the span of time begins",
    },
    "--end": {
        "type": _parse_time,
        "default": "now",
        "help": "last run time (%(default)s)",
    },
    "--flush-interval": {
        "type": _seconds,
        "default": "1",
        "help": "seconds between batches (%(default)s)",
    },
    "--max-files": {"type": int, "help": "most landed files per batch"},
    "--once": {"action": "store_true", "help": "stop after catching up"},
    "--grain": {
        "choices": list(UNITS),
        "default": "hour",
        "help": "time bucket of the charts (%(default)s)",
    },
    "--charts": {"help": "folder for the chart data (inside the store)"},
    "--days": {"help": "days of history for an hourly forecast (30)"},
    "--hours": {"help": "hours of history for a minute forecast (6)"},
    "--periods": {"help": "steps ahead (24)"},
    "--granularity": {"help": "hour or minute (hour)"},
    "--param": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "value for a :NAME marker",
    },
    "--url": {"required": True, "help": "JDBC URL"},
    "--table": {"default": "coin_ticks", "help": "table in the database (%(default)s)"},
    "--user": {"help": f"database user; the password comes from {PASSWORD_ENV_VAR}"},
    "--lookback-hours": {"type": float, "default": 6, "help": "(%(default)s)"},
    "--min-age-hours": {
        "type": float,
        "default": 24,
        "help": "list only folders older than this (%(default)s)",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "symbol": {"help": "the symbol to forecast"},
    "statement": {"help": "SQL text"},
    **MODEL_OPTIONS,
}


def _store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.database)


def _clock(args: Namespace) -> Callable[[], datetime]:
    return lambda: args.clock or wall_clock()


def _symbols(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.SYMBOLS_SCHEMA).parquet(args.symbols)


def _settings(args: Namespace) -> ModelSettings:
    return ModelSettings(**{name: getattr(args, name) for name in MODEL_SETTINGS})


def _setup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create a store, load exported ticks and forecasts, and show any constraint violations."""
    exports = Snapshot(spark, args.exports)
    return setup.set_up_store(_store(spark, args), exports.ticks, exports.forecasts)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a table of ticks, quarantining those that break a constraint, and show the quarantine."""
    store = _store(spark, args)
    setup.load_ticks(
        spark.read.schema(schemas.TICKS_SCHEMA).parquet(args.ticks),
        store.ticks,
        store.quarantine,
    )
    return store.quarantine.read()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest feed files as they land."""
    store = _store(spark, args)
    frames = stream_frames(spark, args.landing, args.max_files)
    interval = None if args.once else args.flush_interval
    checkpoint = store.checkpoint("ingest")
    start_ingest(
        frames, _symbols(spark, args), store.ticks, store.rejects, checkpoint, interval
    ).awaitTermination()


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a folder of landed feed files in one run, and show the ticks it added."""
    store = _store(spark, args)
    return ingest.backfill(
        args.landing, _symbols(spark, args), store.ticks, store.rejects
    )


def _run_forecast_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: Namespace
) -> DataFrame:
    store = _store(spark, args)
    ticks = store.ticks.read_since(args.now - HOURLY_LOOKBACK)
    return job(
        ticks,
        _symbols(spark, args),
        store.forecasts,
        store.path("reports"),
        args.now,
        _settings(args),
    )


def _forecast_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast every tracked symbol, save the forecasts and write a report."""
    return _run_forecast_job(forecasting.forecast_all, spark, args)


def _forecast_priority(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit the priority symbols, save the forecasts and write a report."""
    return _run_forecast_job(forecasting.refresh_priority, spark, args)


def _process_requests(requests: DataFrame, args: Namespace) -> DataFrame:
    spark = requests.sparkSession
    store = _store(spark, args)
    symbols = _symbols(spark, args)
    ticks = store.ticks.read_since(
        history_start(resolve_requests(requests, symbols), args.now)
    )
    return on_demand.process_requests(
        requests,
        ticks,
        symbols,
        store.forecasts,
        store.path("responses"),
        args.now,
        _settings(args),
    )


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast one symbol, save the forecast and print the JSON response."""
    request = (
        1,
        args.now,
        args.symbol,
        args.days,
        args.periods,
        args.granularity,
        args.hours,
    )
    response = _process_requests(
        spark.createDataFrame([request], schemas.REQUESTS_SCHEMA), args
    )
    print(response.drop("request_id").selectExpr("to_json(struct(*))").first()[0])


def _answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a table of forecast requests, save the forecasts and write a JSON response each."""
    return _process_requests(
        spark.read.schema(schemas.REQUESTS_SCHEMA).parquet(args.requests), args
    )


def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Do the unfinished scheduled forecast runs of a span of time, and show their outcomes."""
    store = _store(spark, args)
    schedule.catch_up_store(
        store, _symbols(spark, args), args.start, args.end, _settings(args)
    )
    return store.run_log.read_since(args.start)


def _save_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save model output into the forecast table, and show the runs refused so far."""
    store = _store(spark, args)
    output = spark.read.schema(schemas.MODEL_OUTPUT_SCHEMA).parquet(args.model_output)
    saving.save_model_output(output, store.forecasts, store.refused_runs)
    return store.refused_runs.read()


def _sentiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast every tracked symbol and show the sentiment that the saved forecasts imply."""
    store = _store(spark, args)
    symbols = _symbols(spark, args)
    return forecasting.refresh_sentiment(
        store.ticks.read(), symbols, store.forecasts, args.now, _settings(args)
    )


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard's chart data."""
    store = _store(spark, args)
    charts = Store(spark, args.charts).charts if args.charts else store.charts
    return dashboard.refresh_from_store(store, charts, args.now, UNITS[args.grain])


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, scheduled refits and dashboard refreshes side by side."""
    store = _store(spark, args)
    frames = stream_frames(spark, args.landing, args.max_files)
    service = MarketService(
        frames,
        _symbols(spark, args),
        store,
        args.flush_interval,
        _settings(args),
        _clock(args),
    )
    with service:
        if args.once:
            service.catch_up()
        else:
            spark.streams.resetTerminated()
            spark.streams.awaitAnyTermination()


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Raise an alert while the feed omits a tracked symbol, and close it when the symbol returns."""
    store = _store(spark, args)
    frames = stream_frames(spark, args.landing)
    monitor = InactivityMonitor(
        store,
        _symbols(spark, args),
        _clock(args),
        args.start,
        args.limit_minutes * MINUTE,
    )
    monitor.listen(
        frames, store.checkpoint("silence"), interval=None
    ).awaitTermination()
    monitor.check()
    if not args.once:
        monitor.listen(frames, store.checkpoint("silence"))
        monitor.keep_time(store.checkpoint("silence-timer"))
        spark.streams.resetTerminated()
        spark.streams.awaitAnyTermination()
    return monitor.alerts()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the days before today, and print the folders that are no longer in use."""
    store = _store(spark, args)
    for table in (store.ticks, store.rejects):
        compaction.compact(table, before_day=format_partition_date(args.now))
    for table in (
        store.ticks,
        store.rejects,
        store.forecasts,
        store.run_log,
        store.charts,
    ):
        for directory in table.superseded(args.min_age_hours * HOUR):
            print(directory)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over a store's tables, their combined view, the boards, symbol_forecast() and {batch_report}."""
    store = _store(spark, args)
    symbols = _symbols(spark, args)
    settings = _settings(args)
    recent_ticks = store.ticks.read_since(args.now - HOURLY_LOOKBACK)
    sql.register_store(store)
    sql.register_report_views(store.ticks.read(), store.forecasts.read(), args.now)
    sql.register_forecast_function(recent_ticks, symbols, args.now, settings)
    batch = sql.BatchForecast(
        recent_ticks,
        symbols,
        store.forecasts,
        store.path("reports"),
        args.now,
        settings,
    )
    result = batch.run_statement(
        args.statement, dict(pair.split("=", 1) for pair in args.param)
    )
    return (
        sql.save_forecast_responses(result, store.forecasts, args.now, args.save)
        if args.save
        else result
    )


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the listed symbols' recent ticks from a relational database."""
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        args.url,
        args.table,
        {name: value for name, value in credentials.items() if value},
    )
    return read_recent_ticks(
        database, _symbols(spark, args), args.now, args.lookback_hours * HOUR
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of exported tables."""
    return QUERIES[args.name](spark, args.exports)


_STORE_FLAGS = ("--store", "--database")
_FEED_FLAGS = (*_STORE_FLAGS, "--symbols", "--landing")
_STREAM_FLAGS = (*_FEED_FLAGS, "--flush-interval", "--max-files", "--once")
_MODEL_FLAGS = (*_STORE_FLAGS, "--symbols", *MODEL_OPTIONS)

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "setup": (_setup, [*_STORE_FLAGS, "--exports", "--output"]),
    "load": (_load, [*_STORE_FLAGS, "--ticks", "--output"]),
    "ingest": (_ingest, _STREAM_FLAGS),
    "backfill": (_backfill, [*_FEED_FLAGS, "--output"]),
    "forecast": (
        _forecast,
        [
            "symbol",
            *_MODEL_FLAGS,
            "--now",
            "--days",
            "--periods",
            "--granularity",
            "--hours",
        ],
    ),
    "answer": (_answer, [*_MODEL_FLAGS, "--requests", "--now", "--output"]),
    "forecast-all": (_forecast_all, [*_MODEL_FLAGS, "--now", "--output"]),
    "forecast-priority": (_forecast_priority, [*_MODEL_FLAGS, "--now", "--output"]),
    "catch-up": (_catch_up, [*_MODEL_FLAGS, "--start", "--end", "--output"]),
    "save-runs": (_save_runs, [*_STORE_FLAGS, "--model-output", "--output"]),
    "sentiment": (_sentiment, [*_MODEL_FLAGS, "--now", "--output"]),
    "dashboard": (_dashboard, [*_STORE_FLAGS, "--charts", "--grain", "--now"]),
    "serve": (_serve, [*_STREAM_FLAGS, *MODEL_OPTIONS, "--clock"]),
    "watch": (
        _watch,
        [*_FEED_FLAGS, "--start", "--limit-minutes", "--clock", "--once", "--output"],
    ),
    "compact": (_compact, [*_STORE_FLAGS, "--now", "--min-age-hours"]),
    "sql": (
        _sql,
        ["statement", *_MODEL_FLAGS, "--param", "--save", "--now", "--output"],
    ),
    "extract": (
        _extract,
        [
            "--url",
            "--table",
            "--user",
            "--symbols",
            "--lookback-hours",
            "--now",
            "--output",
        ],
    ),
    "query": (_query, ["name", "--exports", "--output"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="tickcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, output=None)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    result = args.command(spark or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
