"""Price arithmetic that is as accurate at 0.00001 as at 50,000.

Prices are ``decimal(38,8)``. Spark reduces the scale to 7 on subtraction and 6 on division, which loses changes in
very small prices. Exact calculations therefore cast the operands to a lower precision first. Statistics use *units*:
integer multiples of 0.00000001 stored as doubles, whose differences have no rounding error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickcast.functions.statistics import dispersion_sql
from tickcast.schemas import PRICE_TYPE

UNITS_PER_PRICE = 1e8
PRICE_LIMIT = 1e30

# A mean of doubles is reliable to this many decimal places; further digits depend on summation order.
RELIABLE_DECIMAL_PLACES = 11

MERGED_TOTALS = {
    "tick_count": "sum(tick_count)",
    "exact_sum": "IF(count(exact_sum) = count(*), try_sum(exact_sum), NULL)",
    "rough_sum": "sum(rough_sum)",
}


def _to_units_sql(price: str) -> str:
    return f"rint(CAST({price} AS DOUBLE) * {UNITS_PER_PRICE}D)"


def to_units(price: str) -> Column:
    """Convert ``price`` to units of 0.00000001."""
    return expr(_to_units_sql(price))


def price_totals(price: str = "price") -> list[Column]:
    """Return the partial aggregates for an order-independent mean: ``tick_count``, ``exact_sum``, ``rough_sum``.

    ``rough_sum`` is a fallback, used only when the exact sum overflows.
    """
    return [
        expr("count(*) AS tick_count"),
        expr(f"try_sum({price}) AS exact_sum"),
        expr(f"sum(CAST({price} AS DOUBLE)) AS rough_sum"),
    ]


def merged_totals() -> list[Column]:
    """Return the expressions that merge partial aggregates from :func:`price_totals`."""
    return [expr(sql).alias(name) for name, sql in MERGED_TOTALS.items()]


def mean_from_totals() -> Column:
    """Compute the mean price from the :func:`price_totals` columns."""
    total = _to_units_sql("coalesce(CAST(exact_sum AS DOUBLE), rough_sum)")
    return expr(f"{total} / tick_count / {UNITS_PER_PRICE}D")


def mean_price(price: str) -> Column:
    """Return an aggregate for the mean of the non-null prices."""
    return expr(f"avg({_to_units_sql(price)}) / {UNITS_PER_PRICE}D")


def price_stddev(price: str) -> Column:
    """Return an aggregate for the sample standard deviation: null for one price, exactly 0 for constant prices."""
    return expr(
        f"{dispersion_sql('stddev_samp', _to_units_sql(price))} / {UNITS_PER_PRICE}D"
    )


def absolute_error(predicted: str, actual: str) -> Column:
    """Compute ``|predicted - actual|`` to 8 decimal places, or 7 for operands of 1e29 or more."""
    exact_diff = (
        f"try_cast({predicted} AS DECIMAL(37,8)) - try_cast({actual} AS DECIMAL(37,8))"
    )
    return expr(
        f"abs(coalesce({exact_diff}, try_cast({predicted} - {actual} AS {PRICE_TYPE})))"
    )


def percentage_error(predicted_units: str, actual_units: str) -> Column:
    """Compute the absolute percentage error of prices given in units; null if the actual price is zero."""
    return expr(
        f"try_divide(abs({predicted_units} - {actual_units}) * 100, {actual_units})"
    )


def range_percent(high: str, low: str, mean: str) -> Column:
    """Compute ``high - low`` as a percentage of ``mean``; null if the mean is zero."""
    return expr(
        f"try_divide(({_to_units_sql(high)} - {_to_units_sql(low)}) * 100, {mean} * {UNITS_PER_PRICE}D)"
    )


def change_percent(predicted: str, price: str) -> Column:
    """Compute the signed percent change from ``price``, rounded half away from zero to 2 places; null for a zero price.

    Subtracting the remainder truncates the quotient to three decimal places, which avoids double rounding.
    Operands of 1e22 or more fall back to floating-point division.
    """
    base = f"nullif(try_cast({price} AS DECIMAL(30,8)), 0)"
    scaled = f"(try_cast({predicted} AS DECIMAL(30,8)) - {base}) * 100000"
    thousandths = (
        f"try_divide(CAST({scaled} AS DECIMAL(37,8)) - {scaled} % {base}, {base})"
    )
    fallback = (
        f"round(try_divide(CAST({predicted} AS DOUBLE) - {price}, {price}) * 100, 2)"
    )
    return expr(
        f"coalesce(CAST(round({thousandths}, -1) AS DOUBLE) / 1000, {fallback})"
    )


def within_bounds(
    price: str, lower: str = "lower_bound", upper: str = "upper_bound"
) -> Column:
    """Check whether ``lower <= price <= upper``; false if either bound is null."""
    return expr(f"coalesce({price} >= {lower} AND {price} <= {upper}, false)")


def remove_float_noise(mean: Column) -> Column:
    """Round off floating-point summation error in ``mean`` so that threshold comparisons are stable."""
    return F.round(mean, RELIABLE_DECIMAL_PLACES)


def round_half_up(mean: Column, scale: int = 2) -> Column:
    """Round ``mean`` half away from zero to ``scale`` decimal places."""
    return F.round(remove_float_noise(mean), scale)


def any_invalid_price_sql(*values: str) -> str:
    """Build a SQL predicate that is true if any double is NaN, infinite or too large for a price. Ignores nulls."""
    magnitudes = ", ".join(f"abs({value})" for value in values)
    return f"(greatest({magnitudes}, 0D) >= {PRICE_LIMIT}D)"


def to_price(value: str) -> Column:
    """Cast a double to a price using its shortest decimal representation, rounded half away from zero to 8 places.

    Java 17 prints spurious digits for some doubles of 1e16 or more, so those use the shortest string that
    round-trips to the same double.
    """
    candidates = [
        f"format_string('%.{precision}e', {value})" for precision in (14, 15, 16)
    ]
    when_clauses = " ".join(
        f"WHEN try_cast({text} AS DOUBLE) = {value} THEN try_cast({text} AS {PRICE_TYPE})"
        for text in candidates
    )
    return expr(
        f"CASE WHEN abs({value}) < 1e16 THEN try_cast({value} AS {PRICE_TYPE}) {when_clauses} END"
    )
