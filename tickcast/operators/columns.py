"""Prevent repeated evaluation of expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_costly_columns(rows: DataFrame, *columns: Column) -> DataFrame:
    """Add the aliased ``columns`` so that each is evaluated once per row, regardless of downstream filters.

    Spark inlines a projected expression into every filter that references it, but does not inline through a
    generator. Predicate pushdown still applies to the other columns.
    """
    return rows.select("*", inline(array(struct(*columns))))
