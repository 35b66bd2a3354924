"""Exact money and ratio expressions.

Money stays DECIMAL end to end. Division of decimals keeps at least six fractional digits before
rounding, and `round` on decimals rounds halves away from zero; `bround` rounds them to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_SUM = "decimal(24,2)"
RATIO_2 = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den; NULL when den is 0 or NULL (no error under ANSI mode)."""
    return F.try_divide(col(num), col(den))


def ratio_half_up(num: str | Column, den: str | Column, places: int = 2, dtype: str = RATIO_2) -> Column:
    """num / den rounded to `places` with halves away from zero; NULL at a zero or NULL divisor."""
    return F.round(safe_ratio(num, den), places).cast(dtype)


def sum_revenue(c: str | Column = "revenue_usd") -> Column:
    """Sum of money, NULLs skipped, typed decimal(24,2)."""
    return F.sum(col(c)).cast(REVENUE_SUM)


def sum_units(c: str | Column = "units_sold") -> Column:
    """Sum of unit counts as bigint; negative units (reversals) count as given."""
    return F.sum(col(c).cast("bigint"))
