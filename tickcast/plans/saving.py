"""Save externally generated model output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tickcast.operators.model_output import refused_runs, get_latest_writes
from tickcast.sources.keyed import insert_new, upsert_with_ids
from tickcast.sources.scratch import cached
from tickcast.sources.tables import Table


def save_model_output(
    model_output: DataFrame,
    forecasts: Table,
    rejects: Table,
    write_fn: Callable[[Table, DataFrame], None] = upsert_with_ids,
) -> None:
    """Record runs that violate a constraint, and save the latest row per key from the other runs with ``write_fn``.

    Rejection depends only on the current ``model_output``, so a corrected run can be saved under its original id.
    """
    with cached(refused_runs(model_output)) as rejected_runs:
        insert_new(rejects, rejected_runs)
        write_fn(forecasts, get_latest_writes(model_output, rejected_runs))
