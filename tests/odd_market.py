"""A small synthetic market dataset covering many edge cases. Malformed frames and values are intentional."""

from __future__ import annotations

import json
import math
import random
from decimal import Decimal

from tests.builders import (
    ABSENT,
    at,
    dec,
    forecast,
    make_frame,
    make_hourly_ticks,
    to_epoch_millis,
    make_request,
    symbol,
    make_tick,
    make_ticker,
    make_ticks,
    write,
)
from tickcast.functions.times import HOUR, MILLISECOND, MINUTE, SECOND

BASE_PRICES = {
    "KORVAUSD": 40_000.0,
    "TELMOUSD": 0.00001,
    "korvausd": 3.0,
    "KORVAUSD ": 5.0,
    "ÉCU'USD": 7.0,
    "": 2.0,
}
PRIORITY_SYMBOLS = ("KORVAUSD", "TELMOUSD", "YOUNGUSD", "ÉCU'USD", "SILENTUSD")
OTHER_SYMBOLS = (
    "FLATUSD",
    "ZEROUSD",
    "HALTEDUSD",
    "NEWUSD",
    "SPLITUSD",
    "THINUSD",
    "HUGEUSD",
)

# Boundaries of the lookback windows and time bands, in hours before now.
BOUNDARY_HOURS = (720, 168, 72, 24, 6, 2, 1.5, 1, 0.5, 0)


def _generate_ticks(rng: random.Random) -> list[dict]:
    rows = []
    for name, base_price in BASE_PRICES.items():
        times = {
            at(minutes=-5 * rng.randrange(600))
            + rng.choice((-1, 0, 0, 1)) * MILLISECOND
            for _ in range(260)
        }
        times |= {
            at(hours=-hours) + offset * MILLISECOND
            for hours in BOUNDARY_HOURS
            for offset in (-1, 0, 1)
        }
        for time in sorted(times):
            rows.append(
                make_tick(
                    name,
                    time,
                    0 if rng.random() < 0.03 else base_price * rng.uniform(0.96, 1.04),
                )
            )
    rows += make_hourly_ticks("FLATUSD", 55, lambda _: 0.1) + make_ticks(
        "FLATUSD", SECOND, 6, lambda _: 0.1, at(hours=-1)
    )
    rows += make_hourly_ticks("ZEROUSD", 30, lambda _: 0)
    rows += make_hourly_ticks("HUGEUSD", 30, lambda index: 1e13 + 1e11 * (index % 7))
    rows += make_hourly_ticks("YOUNGUSD", 23, lambda index: 9 + math.sin(index))
    rows += make_ticks(
        "HALTEDUSD", HOUR, 24, lambda index: 20 + math.cos(index), at(hours=-30)
    )
    rows += make_ticks(
        "NEWUSD", MINUTE, 10, lambda index: 1 + index % 3 / 100, at(seconds=-30)
    )
    for second in (10, 50):
        rows += make_ticks(
            "SPLITUSD",
            MINUTE,
            9,
            lambda index: 4 + index / 50,
            at(minutes=-5, seconds=second),
        )
    rows += make_ticks("THINUSD", MINUTE, 9, lambda index: 6.0 + index, at(seconds=-30))
    for row in rows:
        delay = rng.choice((None, -0.25, 0.000001, 1.5, 1.5, 200_000))
        row["ingest_ts"] = delay and row["event_time"] + delay * SECOND
        row["volume"] = rng.choice(
            (None, dec(rng.uniform(0, 1e3)), dec(rng.uniform(0, 1e3)))
        )
        row["price_change_percent"] = rng.choice(
            (None, Decimal("-1.2345"), Decimal("99999.9999"))
        )
    rng.shuffle(rows)
    return rows


def _generate_forecasts(rng: random.Random) -> list[dict]:
    rows = []
    for name, base_price in {
        **BASE_PRICES,
        "FLATUSD": 0.1,
        "ZEROUSD": 1.0,
        "HUGEUSD": 1e13,
        "SILENTUSD": 1.0,
    }.items():
        times = {at(minutes=30 * step) for step in range(-60, 50)} | {
            at(hours=-168),
            at(hours=-800),
        }
        for time in sorted(times | {at(minutes=-step) for step in range(25, 125, 5)}):
            price = base_price * rng.choice((1, 1.01, 1.03, 1.05, 1.00125, 0.98, -0.5))
            bounds = [
                rng.choice((None, price * factor, price * factor))
                for factor in (0.98, 1.02)
            ]
            creation_times = (
                None,
                time,
                time - HOUR,
                time - 200 * MINUTE,
                at(hours=-2),
                at(hours=-1),
                at(days=-20),
            )
            rows.append(
                forecast(
                    3 * len(rows) - 5,
                    name,
                    time,
                    price,
                    *bounds,
                    rng.choice(creation_times),
                )
            )
    return rows


def _frames(rng: random.Random) -> list[dict]:
    ticker = make_ticker("KORVAUSD")
    payloads = [
        None,
        "",
        "busy",
        "[]",
        " null ",
        json.dumps(ticker),
        json.dumps({"data": [ticker]}),
        str([ticker]),
    ]
    valid_payload = json.dumps([ticker])
    payloads += [
        valid_payload[:-9],
        f"{valid_payload} x",
        f"{valid_payload}]",
        json.dumps([ticker], indent=1),
    ]
    rows = [
        make_frame(index, payload, at(hours=-1))
        for index, payload in enumerate(payloads)
    ]
    values = (
        ABSENT,
        None,
        "",
        "NaN",
        "Infinity",
        "1,5",
        {"value": "1"},
        "1e30",
        " +1.5e-3 ",
        "0.000000005",
        2.5,
        True,
    )
    for index in range(60):
        received_at = at(minutes=index - 20)
        elements = [rng.choice((None, 7, "ping", [ticker], json.dumps(ticker), {}))]
        for _ in range(8):
            name = rng.choice(
                (*BASE_PRICES, "KORVAUSD", "TELMOUSD", "NEWUSD", 12, None, ABSENT)
            )
            time = (
                received_at
                + rng.choice((0, 0, -60, -120, 600, 600.001, -600, -600.001, -259_200))
                * SECOND
            )
            edge_case_times = (
                str(to_epoch_millis(time)),
                f" +{to_epoch_millis(time)} ",
                to_epoch_millis(time) + 0.5,
                to_epoch_millis(time) * 1000,
                "soon",
            )
            overrides = rng.choice(
                (
                    {},
                    {},
                    {rng.choice("cpPhlv"): rng.choice(values)},
                    {"E": rng.choice(edge_case_times)},
                )
            )
            elements.append(
                make_ticker(name, time, rng.choice(("1.5", "1.50", "2")), **overrides)
            )
        rows.append(make_frame(100 + 3 * index, elements, received_at))
    return rows + rows[::7]


def _generate_model_output(rng: random.Random) -> list[dict]:
    edge_cases = [
        {"symbol": None},
        {"symbol": "X" * 17},
        {"ds": None},
        {"yhat": None},
        {"yhat": math.nan},
    ]
    edge_cases += [
        {"yhat_lower": -math.inf},
        {"yhat_upper": 1e30},
        {"symbol": "É" * 16},
    ]
    rows = []
    for run in range(24):
        name = rng.choice(list(BASE_PRICES))
        unit = rng.choice((None, "hour"))
        for step in range(6):
            yhat = rng.choice(
                (0.0, 0.000000125, -0.000000125, 1.005, rng.uniform(-5, 50_000))
            )
            extras = {
                "yhat_lower": rng.choice((None, yhat - 1)),
                "period_unit": unit,
                "training_days": step or None,
            }
            rows.append(
                write(
                    7_001 * (run * 7 % 24 * 6 + step),
                    run,
                    name,
                    at(hours=22 + step),
                    yhat,
                    **extras,
                )
            )
        if run < len(edge_cases):
            rows[-2] |= edge_cases[run]
    return rows + rows[::5]


def _generate_requests(rng: random.Random) -> list[dict]:
    numeric_inputs = (
        None,
        None,
        "",
        " 2 ",
        "+1",
        "001",
        "0",
        "-1",
        "2.5",
        "1e1",
        "٣",
        "3\n",
        "2147483648",
        "x" * 3000,
    )
    lookbacks = (*numeric_inputs, "2147483647", "-2147483648")
    rows = [
        make_request(0, "KORVAUSD", days="2147483647"),
        make_request(1, "SPLITUSD", granularity="minute"),
    ]
    for index in range(1, 150):
        name = rng.choice(
            (*PRIORITY_SYMBOLS, *OTHER_SYMBOLS, *BASE_PRICES, 'long "and" 100%s' * 40)
        )
        granularity = rng.choice(
            (None, "hour", "minute", "minute", "Minute", "minute ", "day")
        )
        params = {
            "days": rng.choice(lookbacks),
            "hours": rng.choice(lookbacks),
            "periods": rng.choice(numeric_inputs),
        }
        rows.append(make_request(2 * index, name, granularity=granularity, **params))
    return rows


def tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for all six tables, keyed by table name."""
    rng = random.Random(7)
    return {
        "tracked_symbols": [
            symbol(name, name in PRIORITY_SYMBOLS)
            for name in (*PRIORITY_SYMBOLS, *OTHER_SYMBOLS, "12")
        ],
        "coin_ticks": _generate_ticks(rng),
        "coin_forecasts": _generate_forecasts(rng),
        "ticker_frames": _frames(rng),
        "pending_forecasts": _generate_model_output(rng),
        "forecast_requests": _generate_requests(rng),
    }
