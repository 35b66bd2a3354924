"""Explains revenue: what changed it from year to year, and what discounts gave up and gained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.functions.money import REVENUE_SUM, sum_revenue
from gamemart.operators.skew import hot_keys, split_hot_join
from gamemart.plans.fact_reports import accepted_sales
from gamemart.sources.tables import load_star, stage_table


def _units(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(12,0)")


def revenue_growth_drivers(sales: DataFrame, first: int = 2024, last: int = 2025) -> DataFrame:
    """Each platform's revenue change per year, split into four effects that add up to it.

    Games sold in both years add what the change in units is worth at the old price, and the rest as a price
    effect. Games with units in one of the years only, or in none, count as started and stopped.
    """
    year = F.year("sale_date")
    per_year = sales.where(year.between(first - 1, last)).groupBy("platform_id", "game_id", year.alias("sold_in")).agg(
        F.sum(F.col("units_sold").cast("bigint")).alias("units"), sum_revenue().alias("revenue"))
    # a year's sales count for that year and, as the year before, for the next one
    both = per_year.withColumn("year", F.explode(F.array("sold_in", F.col("sold_in") + 1))).where(F.col("year").between(first, last))
    now = F.col("year") == F.col("sold_in")
    either = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    games = both.groupBy("platform_id", "year", "game_id").agg(
        _units(either("units", now)).alias("u"), _units(either("units", ~now)).alias("u0"),
        either("revenue", now).cast("decimal(16,2)").alias("r"), either("revenue", ~now).cast("decimal(16,2)").alias("r0"))
    stayed = (F.col("u") > 0) & (F.col("u0") > 0)
    from_units = F.when(stayed, (F.col("u") - F.col("u0")) * F.col("r0") / F.col("u0"))
    from_price = F.when(stayed, F.col("r") - F.col("r0") - from_units)
    total = lambda c: F.round(F.coalesce(F.sum(c), F.lit(0)), 2).cast(REVENUE_SUM)
    return games.groupBy("platform_id", "year").agg(
        total(F.col("r0")).alias("previous_revenue"), total(F.col("r")).alias("revenue"), total(from_units).alias("units_effect"), total(from_price).alias("price_effect"),
        total(F.when(~stayed, F.col("r"))).alias("started_games"), total(F.when(~stayed, -F.col("r0"))).alias("stopped_games"))


def discount_effect(sales: DataFrame, games: DataFrame) -> DataFrame:
    """Per whole percent of discount: sales, units, revenue, what the list price would have brought beyond it, and uplift.

    Uplift compares the units with those that the same games sell on average in a sale at full price. Games
    that never sold at full price are left out, and so are free games and sales without units.
    """
    sold = sales.where("units_sold > 0").select("sale_id", "game_id", "units_sold", "revenue_usd")
    prices = games.where("base_price_usd > 0").select("game_id", "base_price_usd")
    priced = split_hot_join(sold, prices, "game_id", "inner", hot_keys(sold, "game_id"), salt_source="sale_id")
    listed = priced.withColumn("listed", (_units("units_sold") * F.col("base_price_usd")).cast("decimal(18,2)"))
    off = listed.withColumn("off", (100 * (F.col("listed") - F.col("revenue_usd"))).cast("decimal(22,2)"))
    percent = F.expr("cast(sign(off) as int) * cast((2 * abs(off) + listed) div (2 * listed) as int)")  # halves away from zero
    per_game = stage_table(off.groupBy("game_id", percent.alias("discount_pct")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("units_sold").cast("bigint")).alias("units"), sum_revenue().alias("revenue"), sum_revenue("listed").alias("listed")), "discounts")
    full_price = per_game.where("discount_pct = 0").select("game_id", F.col("n").alias("n0"), F.col("units").alias("units0"))
    expected = F.sum(F.col("n").cast("double") * F.col("units0") / F.col("n0"))
    return per_game.join(full_price, "game_id").groupBy("discount_pct").agg(
        F.sum("n").alias("sales_count"), F.sum("units").alias("units"), sum_revenue("revenue").alias("revenue"),
        (F.sum("listed") - F.sum("revenue")).cast(REVENUE_SUM).alias("revenue_given_up"), (F.sum("units") / expected).alias("uplift"))


def run_revenue_growth_drivers(spark: SparkSession, base: str) -> DataFrame:
    return revenue_growth_drivers(accepted_sales(load_star(spark, base)))


def run_discount_effect(spark: SparkSession, base: str) -> DataFrame:
    db = load_star(spark, base)
    return discount_effect(accepted_sales(db), db.games)
