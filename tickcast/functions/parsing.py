"""Strict parsing of untrusted strings. Invalid values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tickcast.functions.times import (
    MIN_EPOCH_MILLIS,
    MAX_EPOCH_MILLIS,
    MILLISECOND,
    from_epoch_sql,
)

# Possessive quantifiers keep matching linear on values that are thousands of characters long.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def _parse_integer_sql(text: str, data_type: str) -> str:
    return f"CASE WHEN {text} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({text} AS {data_type}) END"


def parse_integer(text: str, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and space padding as ``data_type``; null if invalid or out of range."""
    return expr(_parse_integer_sql(text, data_type))


def parse_decimal(text: str, data_type: str) -> Column:
    """Parse a finite number with an optional exponent as ``data_type``, rounding half away from zero.

    Returns null if the value is invalid or overflows after rounding. Values that underflow to zero as doubles are
    replaced with ``'0'``, because the decimal cast would otherwise expand every digit of ``1e-999999999``.
    """
    return expr(
        f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' "
        f"THEN try_cast(IF(try_cast({text} AS DOUBLE) = 0, '0', {text}) AS {data_type}) END"
    )


def parse_epoch_millis(text: str) -> Column:
    """Parse integer epoch milliseconds as a timestamp; null if invalid or outside the years 1 to 9999."""
    return expr(
        f"CASE WHEN try_cast({text} AS BIGINT) BETWEEN {MIN_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS} "
        f"THEN {from_epoch_sql(_parse_integer_sql(text, 'bigint'), MILLISECOND)} END"
    )
