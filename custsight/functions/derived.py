"""Derived profile columns: level recodes and row sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(c, mapping: dict[str, str]) -> Column:
    """Replace exact matches from ``mapping``; other values and nulls pass through."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for source, target in mapping.items():
        expr = (F.when(c == source, F.lit(target)) if expr is None
                else expr.when(c == source, F.lit(target)))
    return c if expr is None else expr.otherwise(c)


def row_sum(cols) -> Column:
    """Sum of the columns; one null term makes the whole sum null."""
    return reduce(lambda a, b: a + b, [F.col(c) if isinstance(c, str) else c for c in cols])


# Leading or trailing whitespace of any kind, including no-break spaces.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_spaces(c) -> Column:
    """Trim all Unicode whitespace (``trim`` removes only ASCII spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")
