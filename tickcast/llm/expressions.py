"""SQL fragments shared by the operators that stay inside the JVM."""

from __future__ import annotations

TERM_CHARACTERS = r"\p{L}\p{N}\p{M}"

# Tells documents apart even if ids are null or repeated: null fields of two structs compare equal in a join.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'digest', xxhash64(text))"


def literal(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(body: str, **bindings: str) -> str:
    """``body`` with names bound to values, each computed once and visible to the bindings after it.

    A column alias does not promise this: Catalyst may inline it into a lambda, where it runs once per element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """The running sums of an array, or its running ``combine``, in log2(n) passes rather than n."""
    earlier = combine.format("cell", "cells[place - shiftleft(1, pass)]")
    step = f"transform(cells, (cell, place) -> IF(place < shiftleft(1, pass), cell, {earlier}))"
    passes = "sequence(0, int(log2(greatest(size(scanned), 1))))"
    return let(f"aggregate({passes}, scanned, (cells, pass) -> {step})", scanned=values)


def extract_terms(text: str) -> str:
    """The lower-cased runs of letters and digits in ``text``, in order; none for null."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), {literal(f'[{TERM_CHARACTERS}]+')}, 0)"
