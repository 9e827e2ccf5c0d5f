"""Test analytics reports on inputs small enough to verify by hand."""

from __future__ import annotations

from tests.builders import at, forecast, make_symbols_df, table, make_tick, make_ticks
from tickcast import schemas
from tickcast.analytics import indicators, market
from tickcast.functions.times import HOUR, SECOND
from tickcast.queries.defaults import NOW


def test_correlation_is_null_for_constant_returns(spark):
    constant_growth = make_ticks(
        "STEADY", HOUR, 8, lambda hour: str(11**hour * 10 ** (7 - hour)), at()
    )
    fluctuating = make_ticks("LEADER", HOUR, 8, lambda hour: 5.0 + hour % 3, at())
    (row,) = indicators.return_correlation(
        table(schemas.TICKS_SCHEMA, constant_growth + fluctuating),
        make_symbols_df("LEADER"),
        NOW,
    ).collect()
    assert tuple(row) == ("STEADY", "LEADER", 7, None)


def test_forecast_at_current_time_is_included_in_snapshot_but_not_horizon(spark):
    ticks = table(
        schemas.TICKS_SCHEMA,
        make_ticks("A", SECOND, 6, lambda index: 1.0 + index % 3, at()),
    )
    forecasts = table(
        schemas.FORECASTS_SCHEMA,
        [forecast(n, "A", at(hours=n), 10.0 + n, created=NOW) for n in range(31)],
    )
    assert market.snapshot(ticks, forecasts, NOW).first().next_hour_forecast == 10
    horizon = market.horizon(ticks, forecasts, NOW).collect()
    assert (len(horizon), horizon[0].predicted_price, horizon[-1].predicted_price) == (
        72,
        11,
        34,
    )


def test_symbol_without_forecast_is_neutral_sorted_last_and_excluded_from_top_movers(
    spark,
):
    ticks = table(
        schemas.TICKS_SCHEMA, [make_tick("A", at(), "100"), make_tick("B", at(), "100")]
    )
    forecasts = table(
        schemas.FORECASTS_SCHEMA,
        [forecast(1, "A", at(hours=-1), "200"), forecast(2, "B", at(), "97.996")],
    )
    board = (
        market.sentiment_board(ticks, forecasts, NOW)
        .select("symbol", "forecast_sentiment")
        .collect()
    )
    assert board == [("B", "BEARISH 📉"), ("A", "NEUTRAL ➡️")]
    movers = (
        market.top_movers(ticks, forecasts, NOW)
        .select("symbol", "predicted_change_percent", "signal")
        .collect()
    )
    assert movers == [("B", -2.0, "📉 Bearish")]
