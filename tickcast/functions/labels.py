"""Sentiment, trading signal and accuracy rating labels for dashboards and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, when

# Labels for a prediction above, below and equal to the price.
SENTIMENTS = ("BULLISH", "BEARISH", "NEUTRAL")
BOARD_SENTIMENTS = ("BULLISH 📈", "BEARISH 📉", "NEUTRAL ➡️")

# Predicted change, in percent, beyond which a trading signal is strong.
STRONG_MOVE_PERCENT = 2

# Ratings from best to worst, and the exclusive upper bounds on mean percentage error for the first three.
RATINGS = ("Excellent", "Good", "Fair", "Poor")
BOARD_RATINGS = ("🎯 Excellent", "✅ Good", "⚠️ Fair", "❌ Poor")
RATING_THRESHOLDS = (1, 3, 5)


def sentiment(predicted: str, price: str, labels: Sequence[str] = SENTIMENTS) -> Column:
    """Label ``predicted`` as bullish, bearish or neutral relative to ``price``. A null prediction is neutral."""
    bullish, bearish, neutral = labels
    is_rising = expr(f"{predicted} > {price}")
    is_falling = expr(f"{predicted} < {price}")
    return when(is_rising, bullish).when(is_falling, bearish).otherwise(neutral)


def trading_signal(change_percent: str) -> Column:
    """Map a predicted change to one of five trading signals. A null change is neutral."""
    change = expr(change_percent)
    return (
        when(change > STRONG_MOVE_PERCENT, "🚀 Strong Bull")
        .when(change > 0, "📈 Bullish")
        .when(change < -STRONG_MOVE_PERCENT, "💥 Strong Bear")
        .when(change < 0, "📉 Bearish")
        .otherwise("➡️ Neutral")
    )


def rating_level(mean_error: str) -> Column:
    """Bucket ``mean_error`` into a level from 0 (best) to 3 (worst). A null error gets the worst level."""
    cases = " ".join(
        f"WHEN {mean_error} < {limit} THEN {level}"
        for level, limit in enumerate(RATING_THRESHOLDS)
    )
    return expr(f"CASE {cases} ELSE {len(RATING_THRESHOLDS)} END")


def rating_label(level: Column, labels: Sequence[str] = RATINGS) -> Column:
    """Return the label for a :func:`rating_level`, or null if the level is null."""
    return get(lit(list(labels)), level)
