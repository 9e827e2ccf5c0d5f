"""Boundary-value tests for column expressions."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import expr

from tests.builders import at, dec, table
from tests.comparison import collect_rows
from tickcast.functions import labels, parsing, prices, times
from tickcast.schemas import PERCENT_TYPE, PRICE_TYPE, TIMESTAMP_TYPE

PRICE_PAIR_SCHEMA = f"a {PRICE_TYPE}, b {PRICE_TYPE}"


def check(expression: Column, schema: str, cases: dict) -> None:
    """Check ``expression`` against ``cases``, which maps values of columns ``a``, ``b`` and ``c`` to expected results."""
    rows = [
        dict(zip("abc", case if isinstance(case, tuple) else (case,))) for case in cases
    ]
    results = [
        row["result"]
        for row in collect_rows(table(schema, rows).select(expression.alias("result")))
    ]
    assert dict(zip(cases, results)) == cases


def test_decimals_are_parsed_strictly_and_rounded_half_away_from_zero(spark):
    valid_cases = {
        "1e-5": "0.00001",
        "0.000000005": "1e-8",
        "-0.000000005": "-1e-8",
        " +7. ": "7",
        ".5": "0.5",
    }
    valid_cases |= {
        "9" * 30: "9" * 30,
        "0e999": "0",
        "1e-999999999": "0",
        "4.9e-9": "0",
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1,5",
        "1 5",
        "0x10",
        "1d",
        "٣",
        "1\n",
        "1e30",
        "1e999999999999",
        "e5",
    ]
    invalid_inputs.append("9" * 30 + ".999999995")
    check(
        parsing.parse_decimal("a", PRICE_TYPE),
        "a string",
        {k: dec(v) for k, v in valid_cases.items()} | dict.fromkeys(invalid_inputs),
    )
    check(
        parsing.parse_decimal("a", PERCENT_TYPE),
        "a string",
        {"99999.99994": dec("99999.9999"), "99999.99995": None},
    )


def test_parse_integer_requires_ascii_digits_within_type_range(spark):
    valid_cases = {
        " 14 ": 14,
        "+6": 6,
        "-3": -3,
        "0" * 5000 + "7": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        None,
        "",
        "2.5",
        "2.0",
        "1e2",
        "2147483648",
        "٣",
        "\t3",
        "3\n",
        "+-3",
        "- 3",
        "1_0",
    ]
    check(
        parsing.parse_integer("a", "int"),
        "a string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_epoch_millis_accepts_timestamps_through_year_9999(spark):
    valid_cases = {
        "1727069554471": datetime(2024, 9, 23, 5, 32, 34, 471000),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999000),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000),
    }
    invalid_inputs = ["253402300800000", "1.5", str(2**63 - 1)]
    check(
        parsing.parse_epoch_millis("a"),
        "a string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_nearest_minute_rounds_half_to_even(spark):
    cases = {30: 0, 90: 2, 150: 2, 150.000001: 3, 89.999999: 1, -30: 0, -90: -2}
    check(
        times.nearest_minute("a"),
        f"a {TIMESTAMP_TYPE}",
        {at(seconds=s): at(minutes=m) for s, m in cases.items()},
    )


def test_time_functions_are_unaffected_by_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 500)
    check(
        times.bucket_start("a", times.HOUR),
        f"a {TIMESTAMP_TYPE}",
        {dst_gap_time: datetime(2024, 3, 10, 2)},
    )
    check(
        expr(times.format_iso_sql("a")),
        f"a {TIMESTAMP_TYPE}",
        {dst_gap_time: "2024-03-10T02:30:00"},
    )
    check(
        times.seconds_between("a", "b"),
        f"a {TIMESTAMP_TYPE}, b {TIMESTAMP_TYPE}",
        {(datetime(2024, 3, 10, 1), dst_gap_time): 5400.0005},
    )
    check(
        times.as_zoned("a"),
        f"a {TIMESTAMP_TYPE}",
        {dst_gap_time: dst_gap_time.replace(tzinfo=timezone.utc)},
    )


def test_timezone_aware_datetimes_are_converted_to_utc():
    aware_time = datetime(2024, 1, 29, 7, 20, tzinfo=timezone(timedelta(hours=7)))
    assert times.floor_time(aware_time, times.HOUR) == datetime(2024, 1, 29)


def test_change_percent_is_exact_for_extreme_prices(spark):
    cases = {
        ("0.00001004", "0.00001001"): 0.3,
        ("1.00005", "1"): 0.01,
        ("0.99995", "1"): -0.01,
        ("1000049999999.99999999", "1000000000000"): 0.0,
        ("1", "0"): None,
        (None, "1"): None,
        ("-9e29", "9e29"): -200.0,
        ("-1", "-2"): -50.0,
    }
    check(
        prices.change_percent("a", "b"),
        PRICE_PAIR_SCHEMA,
        {(dec(a), dec(b)): v for (a, b), v in cases.items()},
    )


@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(10**3, 10**13)),
        min_size=200,
        max_size=200,
    )
)
def test_change_percent_matches_rational_arithmetic(spark, pairs):
    def compute_exact_change_percent(predicted: int, price: int) -> float:
        basis_points = Fraction(predicted - price, price) * 10_000
        return (
            math.copysign(math.floor(abs(basis_points) + Fraction(1, 2)), basis_points)
            / 100
        )

    cases = {
        (Decimal(a).scaleb(-8), Decimal(b).scaleb(-8)): compute_exact_change_percent(
            a, b
        )
        for a, b in pairs
    }
    check(prices.change_percent("a", "b"), PRICE_PAIR_SCHEMA, cases)


def test_absolute_error_preserves_eight_decimal_places(spark):
    cases = {
        ("0.00001001", "0.00001004"): "3e-8",
        ("5e29", "1e29"): "4e29",
        ("9e29", "-9e29"): None,
    }
    check(
        prices.absolute_error("a", "b"),
        PRICE_PAIR_SCHEMA,
        {(dec(a), dec(b)): dec(v) for (a, b), v in cases.items()},
    )


def test_within_bounds_is_inclusive_and_false_for_null_bound(spark):
    cases = {
        ("1", "1", "2"): True,
        ("2", "1", "2"): True,
        ("3", "1", "2"): False,
        ("1", None, "2"): False,
    }
    schema = f"{PRICE_PAIR_SCHEMA}, c {PRICE_TYPE}"
    check(
        prices.within_bounds("a", "b", "c"),
        schema,
        {tuple(map(dec, key)): v for key, v in cases.items()},
    )


def test_to_price_uses_shortest_decimal_representation_of_double(spark):
    values = [
        1.005,
        0.000000125,
        -0.000000125,
        4.9e-9,
        2e23,
        2.82879384806159e17,
        9.9e29,
        38743.590000005,
    ]
    cases = {
        x: Decimal(repr(x)).quantize(Decimal("1e-8"), ROUND_HALF_UP, Context(prec=40))
        for x in values
    }
    check(
        prices.to_price("a"),
        "a double",
        cases | dict.fromkeys([None, math.inf, math.nan, 1e30]),
    )


def test_mean_is_correct_when_decimal_sum_overflows(spark):
    totals = table(f"price {PRICE_TYPE}", [{"price": dec("9e29")}] * 3).agg(
        *prices.price_totals()
    )
    assert math.isclose(
        totals.agg(*prices.merged_totals())
        .select(prices.mean_from_totals())
        .first()[0],
        9e29,
    )


def test_trading_signal_thresholds_are_exclusive(spark):
    cases = {
        2.01: "🚀 Strong Bull",
        2.0: "📈 Bullish",
        0.0: "➡️ Neutral",
        -2.0: "📉 Bearish",
        -2.01: "💥 Strong Bear",
    }
    check(labels.trading_signal("a"), "a double", cases | {None: "➡️ Neutral"})


def test_rating_thresholds_are_inclusive_lower_bounds(spark):
    cases = {
        0.999: "🎯 Excellent",
        1.0: "✅ Good",
        3.0: "⚠️ Fair",
        5.0: "❌ Poor",
        None: "❌ Poor",
    }
    check(
        labels.rating_label(labels.rating_level("a"), labels.BOARD_RATINGS),
        "a double",
        cases,
    )
