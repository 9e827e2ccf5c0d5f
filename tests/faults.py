"""Fault injection for simulating crashes at critical points in a table write."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tickcast.sources.tables import Table

CRASH_MESSAGE = "made-up crash"


@contextmanager
def crashing(
    table: Table, on_call: int = 1, after_publishing: bool = False
) -> Iterator[None]:
    """Fail write number ``on_call`` to the table, either just before or just after it is committed."""
    calls = []

    def inject_failure(write_fn: Callable[..., None]) -> Callable[..., None]:
        def wrapper(*args: object, **kwargs: object) -> None:
            calls.append(args)
            if after_publishing or len(calls) != on_call:
                write_fn(*args, **kwargs)
            if len(calls) == on_call:
                raise OSError(CRASH_MESSAGE)

        return wrapper

    with patch.object(table, "append", inject_failure(table.append)), patch.object(
        table, "adopt", inject_failure(table.adopt)
    ):
        yield
    assert len(calls) >= on_call
