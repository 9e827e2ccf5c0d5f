"""Statistics that support partial aggregation, so a group's rows never have to be shuffled to a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The rank error of an approximate quantile is at most the number of values divided by this.
QUANTILE_ACCURACY = 2000


def dispersion_sql(aggregate: str, value: str) -> str:
    """Build SQL for a variance or standard deviation ``aggregate`` that is exactly 0 for constant values.

    Spark's built-ins can leave a small rounding error when merging partitions, which makes them unsafe as divisors.
    """
    return f"({aggregate}({value}) * sign(max({value}) - min({value})))"


def approx_quantiles(value: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return approximate quantile aggregates that share one sketch, aliased by the keys of ``quantiles``."""
    sketch = f"percentile_approx({value}, array({', '.join(map(str, quantiles.values()))}), {QUANTILE_ACCURACY})"
    return [
        expr(f"{sketch}[{index}] AS {name}") for index, name in enumerate(quantiles)
    ]
