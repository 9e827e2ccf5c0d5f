"""Filter by symbol allowlists. Matching is exact and sensitive to case, whitespace and accents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MAX_INLINE_SYMBOLS = 200


def get_priority_symbols(symbols: DataFrame) -> DataFrame:
    """Return the priority symbols, which are refreshed every half hour."""
    return symbols.filter("is_priority")


def semi_join_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the rows whose symbol is in ``symbols``.

    The list grows with the market, so there is no broadcast hint. Spark broadcasts it only while it is small.
    """
    return df.join(symbols.select("symbol"), "symbol", "left_semi")


def _inline_filter(symbols: DataFrame) -> Column | None:
    symbol_rows = symbols.select("symbol").take(MAX_INLINE_SYMBOLS + 1)
    return (
        col("symbol").isin([row.symbol for row in symbol_rows])
        if len(symbol_rows) <= MAX_INLINE_SYMBOLS
        else None
    )


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter like :func:`semi_join_symbols`, but use ``isin`` for a short list to allow predicate pushdown."""
    predicate = _inline_filter(symbols)
    return semi_join_symbols(df, symbols) if predicate is None else df.filter(predicate)


def prefilter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter to ``symbols`` if the list is short enough to inline. Otherwise return all rows to avoid a shuffle."""
    predicate = _inline_filter(symbols)
    return df if predicate is None else df.filter(predicate)
