"""Plain Python reference implementation of the forecast jobs, computed one symbol at a time."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean

import numpy as np

from tests.comparison import query_duckdb
from tickcast.functions.times import DAY, EPOCH, HOUR, MINUTE, SECOND
from tickcast.model import solver

Series = dict[datetime, float]

MAX_TIMESTAMP = datetime.max


class MarketData:
    """Ticks and tracked symbols loaded from a data directory."""

    def __init__(self, data_dir: str) -> None:
        self.tracked = {
            row["symbol"]: row["is_priority"]
            for row in query_duckdb(data_dir, "FROM tracked_symbols")
        }
        self.ticks = defaultdict(list)
        for row in query_duckdb(data_dir, "FROM coin_ticks ORDER BY event_time"):
            self.ticks[row["symbol"]].append((row["event_time"], row["price"]))

    def series(
        self,
        symbol: str,
        unit: timedelta,
        now: datetime,
        lookback: int,
        until: datetime = MAX_TIMESTAMP,
    ) -> Series:
        """Resample ticks to mean prices. ``lookback`` is in days for hourly series and in hours for minute series."""
        lookback_unit = DAY if unit == HOUR else HOUR
        recent_ticks = [
            (t, price)
            for t, price in self.ticks.get(symbol, [])
            if (now - t) / lookback_unit <= lookback and t <= until
        ]

        def resample(round_fn) -> Series:
            buckets = defaultdict(list)
            for time, price in recent_ticks:
                buckets[EPOCH + round_fn((time - EPOCH) / unit) * unit].append(price)
            return {bucket: float(mean(prices)) for bucket, prices in buckets.items()}

        floored = resample(int)
        return resample(round) if unit == MINUTE and len(floored) < 10 else floored

    def batch_forecast(
        self, symbol: str, now: datetime, until: datetime = MAX_TIMESTAMP
    ) -> Series:
        hourly = self.series(symbol, HOUR, now, 30, until)
        if len(hourly) >= 24:
            return forecast_series(hourly, HOUR, 24)
        return forecast_series(self.series(symbol, MINUTE, now, 1, until), MINUTE, 60)

    def default_forecast(
        self, symbol: str, now: datetime, until: datetime = MAX_TIMESTAMP
    ) -> Series:
        return forecast_series(self.series(symbol, HOUR, now, 30, until), HOUR, 24)


def forecast_series(series: Series, step: timedelta, periods: int) -> Series:
    """Forecast ``periods`` steps ahead. The result is empty if the series has fewer than ten points."""
    if len(series) < 10 or periods < 1:
        return {}
    n_points = len(series)
    future = [max(series) + step * (index + 1) for index in range(periods)]
    seconds = np.array([(time - EPOCH) // SECOND for time in [*series, *future]])
    t = (seconds - seconds[0]) / (seconds[n_points - 1] - seconds[0])
    y = np.array(list(series.values()))
    last_changepoint = 4 * n_points // 5 - 1
    scale = np.abs(y).max() or 1
    changepoints = t[
        np.rint(
            np.linspace(0, last_changepoint, min(25, last_changepoint) + 1)[1:]
        ).astype(int)
    ]
    fourier_terms = solver.fourier_columns(seconds, [(86_400, 8), (604_800, 3)])
    model = solver.solve(
        t[:n_points], y / scale, changepoints, fourier_terms[:n_points], 0.05, 10
    )
    trend = (
        model["offset"]
        + model["slope"] * t
        + np.maximum(t[:, None] - changepoints, 0) @ model["bends"]
    )
    return dict(
        zip(future, scale * (trend + fourier_terms @ model["weights"])[n_points:])
    )
