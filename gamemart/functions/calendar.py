"""Calendar expressions: month names, quarter labels and day spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Month names of the dashboard locale (Brazilian Portuguese, lower case), January first.
MONTH_NAMES_PT_BR = (
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)

# The dashboard's fixed calendar.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def month_name(month_number: Column, names: tuple[str, ...] = MONTH_NAMES_PT_BR) -> Column:
    """Name of a month number 1..12 in the given locale's list."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), month_number.cast("int"))


def in_calendar(date_col: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    return date_col.between(F.lit(start), F.lit(end))


def day_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive, column `date`; empty when start > end."""
    if start > end:
        return spark.createDataFrame([], "date date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )


def month_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per month start between start and end inclusive, column `month`."""
    first = start.replace(day=1)
    last = end.replace(day=1)
    if first > last:
        return spark.createDataFrame([], "month date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             names: tuple[str, ...] = MONTH_NAMES_PT_BR) -> DataFrame:
    """Daily calendar with Year, MonthNumber, MonthName and Quarter labelled 'T1'..'T4'."""
    d = F.col("date")
    return day_spine(spark, start, end).select(
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month_number"),
        month_name(F.month(d), names).alias("month_name"),
        F.concat(F.lit("T"), F.quarter(d).cast("string")).alias("quarter"),
    )
