"""Operators on the sales feed shared by every report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Columns of a delivered sale, in the order used to break ties between copies loaded at the same time.
SALE_COLUMNS = ("game_id", "platform_id", "country_id", "sale_date", "units_sold", "revenue_usd")


def earliest_copies(sales: DataFrame) -> DataFrame:
    """One row per `sale_id` with all delivered columns: its earliest-loaded copy.

    Of copies loaded at the same time the smallest counts, compared column by column with NULLs
    first, so the choice never depends on the order of the feed. Repeats are dropped before the shuffle,
    which is keyed on `sale_id` and so spreads evenly however skewed the games are.
    """
    first = [c for c in ("loaded_at", *SALE_COLUMNS) if c in sales.columns]
    order = [*first, *[c for c in sales.columns if c not in (*first, "sale_id")]]
    return sales.groupBy("sale_id").agg(F.min(F.struct(*order)).alias("_copy")).select(
        *[F.col(c) if c == "sale_id" else F.col(f"_copy.{c}") for c in sales.columns])


def distinct_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """One row per `sale_id` with the named columns, taken from its copy in `earliest_copies`.

    A clean fact without `loaded_at` (one row per sale already) is only projected.
    """
    keep = [c for c in columns if c != "sale_id"]
    if "loaded_at" not in sales.columns:
        return sales.select("sale_id", *keep)
    if not keep:
        return sales.select("sale_id").distinct()
    return earliest_copies(sales).select("sale_id", *keep)


def month_start(col: str | F.Column) -> F.Column:
    """First day of the calendar month of a date column, as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def quarter_start(col: str | F.Column) -> F.Column:
    """First day of the calendar quarter of a date column, as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "quarter")
