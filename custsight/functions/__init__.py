"""Column expressions: all built-in Spark functions, evaluated in the JVM."""

from custsight.functions.dates import parse_day_month_year, valid_day_month_year
from custsight.functions.derived import recode, row_sum

__all__ = ["parse_day_month_year", "valid_day_month_year", "recode", "row_sum"]
