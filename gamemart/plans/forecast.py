"""Forecasts each game's monthly units from its observed sales, by exponential smoothing without the season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.operators.sales import month_start
from gamemart.plans.fact_reports import accepted_sales
from gamemart.plans.planning import seasonal_factor
from gamemart.session import work_folder
from gamemart.sources.tables import load_star, stage_table

LAST_MONTH, MONTHS, WEIGHT = dt.date(2025, 6, 1), 6, 0.3


def monthly_units(sales: DataFrame) -> DataFrame:
    """(game_id, month, units) for months in which a game has sales."""
    return sales.groupBy("game_id", month_start("sale_date").alias("month")).agg(F.sum(F.col("units_sold").cast("bigint")).alias("units"))


def smoothed_level(monthly: DataFrame, last: dt.date = LAST_MONTH, weight: float = WEIGHT) -> DataFrame:
    """(game_id, level): the smoothed monthly units of each game up to `last`, freed from the season.

    The level starts at a game's first month with sales; each later month moves it by `weight` towards the month's
    units, 0 in months without sales. A game's months fit into one array, so no window is needed.
    """
    series = monthly.where(F.col("month") <= F.lit(last)).groupBy("game_id").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))
    months = F.sequence("first", F.lit(last), F.expr("interval 1 month"))
    value = lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0)).cast("double") / seasonal_factor(m).cast("double")
    level = F.aggregate(months, F.lit(None).cast("double"), lambda so_far, m: F.coalesce(weight * value(m) + (1 - weight) * so_far, value(m)))
    return series.select("game_id", level.alias("level"))


def demand_forecast(sales: DataFrame, last: dt.date = LAST_MONTH, months: int = MONTHS, weight: float = WEIGHT) -> DataFrame:
    """Forecast and actual units of each game for the `months` months after `last` (the first day of a month).

    Games without sales up to `last` have no forecast. Later sales change only `actual_units`.
    """
    monthly = stage_table(monthly_units(sales), "monthly_units")
    ahead = F.explode(F.sequence(F.add_months(F.lit(last), 1), F.add_months(F.lit(last), months), F.expr("interval 1 month")))
    forecast = smoothed_level(monthly, last, weight).select("game_id", ahead.alias("month"), "level")
    actual = monthly.where(F.col("month") > F.lit(last))
    return forecast.join(actual, ["game_id", "month"], "left").select(
        "game_id", "month", (F.col("level") * seasonal_factor(F.col("month")).cast("double")).alias("forecast_units"), F.coalesce("units", F.lit(0)).alias("actual_units"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Per month: units forecast and sold, the mean absolute error of a game, and the error as a share of units sold."""
    off = F.abs(F.col("forecast_units") - F.col("actual_units"))
    return forecast.groupBy("month").agg(
        F.count(F.lit(1)).alias("games"), F.sum("forecast_units").alias("forecast_units"), F.sum("actual_units").alias("actual_units"),
        F.avg(off).alias("mean_absolute_error"), F.try_divide(F.sum(off), F.sum("actual_units")).alias("error_share"))


def write_forecast(sales: DataFrame, out: str) -> DataFrame:
    """Store the forecast in `out`/forecast and its error for each month held out in `out`/errors; return the forecast."""
    forecast = demand_forecast(sales)
    forecast.write.parquet(f"{out}/forecast")
    stored = sales.sparkSession.read.schema(forecast.schema).parquet(f"{out}/forecast")
    forecast_errors(stored).coalesce(1).write.parquet(f"{out}/errors")
    return stored


def run_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    return write_forecast(accepted_sales(load_star(spark, base)), work_folder(spark, "demand_forecast"))
