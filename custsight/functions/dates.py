"""Day-month-year enrolment dates such as ``4-9-2022`` or ``04-09-2022``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digit day and month, four digit year, '-' separators, nothing else.
DMY_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year(c) -> Column:
    """Date denoted by ``d-M-yyyy`` text; null when absent, malformed or not a real date.

    ``try_to_date`` alone accepts a three digit day, so the shape is checked
    first; the parser then rejects impossible dates like 31-02-2023.
    """
    c = _col(c)
    return F.when(c.rlike(DMY_SHAPE), F.try_to_date(c, "d-M-yyyy"))


def valid_day_month_year(c) -> Column:
    """True when the text is a real ``d-M-yyyy`` date; false for nulls too."""
    return parse_day_month_year(c).isNotNull()


def month_start(c) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(c), "month")
