"""Helpers for writing expressions as Spark SQL text.

Wide expression lists (dozens of aggregates, per-column casts) are passed to
``selectExpr`` as SQL text: Spark parses them in one call instead of one
call per column operation, which keeps job setup on the driver short.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for SQL (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """A double literal for SQL."""
    return f"CAST({float(value)!r} AS DOUBLE)" if value != value or value in (
        float("inf"), float("-inf")) else f"({float(value):.17e}D)".replace("e", "E")
