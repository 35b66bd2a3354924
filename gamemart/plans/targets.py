"""Splits a yearly unit target over platforms, countries and games by past sales, without losing a unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gamemart.plans.fact_reports import accepted_sales
from gamemart.plans.integrity import IntegrityError
from gamemart.session import work_folder
from gamemart.sources.tables import load_star, stage_table


def apportion(members: DataFrame, total: Column, weight: str, key: str, within: list[str], part: str) -> DataFrame:
    """Add `part`: whole units of each group's `total`, in proportion to `weight`, which add up to it exactly.

    Largest remainders: a member gets the whole part of its quota, and units still missing go one each to the
    largest fractional parts (ties: the smaller `key`). `total` is the same in all rows of a group. A group is sorted in
    one task, so it should hold members of a dimension, not rows of a fact.
    """
    group = Window.partitionBy(*within)
    number = lambda c: c.cast("decimal(19,0)")
    quotas = members.withColumn("_all", F.sum(weight).over(group)).withColumn("_share", number(total) * number(F.col(weight)))
    cut = quotas.withColumn("_whole", F.expr("_share div _all")).withColumn("_rest", F.expr("_share % _all"))
    missing = total - F.sum("_whole").over(group)
    turn = F.row_number().over(group.orderBy(F.desc("_rest"), key))
    return cut.withColumn("_missing", missing).withColumn("_turn", turn).withColumn(
        part, (F.col("_whole") + (F.col("_turn") <= F.col("_missing")).cast("bigint")).cast("bigint")).drop("_all", "_share", "_whole", "_rest", "_missing", "_turn")


def split_target(sales: DataFrame, target: int = 10_000_000, year: int = 2025) -> DataFrame:
    """The part of `target` for each platform, country and game that sold units in `year`.

    The target is split over platforms, each part over the platform's countries, and each of those over its games.
    """
    sold = sales.where((F.col("sale_date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (F.col("sale_date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
    keys = ["platform_id", "country_id", "game_id"]
    games = stage_table(sold.groupBy(*keys).agg(F.sum(F.col("units_sold").cast("bigint")).alias("base_units")).where("base_units > 0"), "target_base")
    countries = games.groupBy("platform_id", "country_id").agg(F.sum("base_units").alias("_units"))
    platforms = countries.groupBy("platform_id").agg(F.sum("_units").alias("_units"))
    by_platform = apportion(platforms, F.lit(target).cast("bigint"), "_units", "platform_id", [], "_platform_part").drop("_units")
    by_country = apportion(countries.join(by_platform, "platform_id"), F.col("_platform_part"), "_units", "country_id", ["platform_id"], "_country_part")
    joined = games.join(by_country.select("platform_id", "country_id", "_country_part"), ["platform_id", "country_id"])
    return apportion(joined, F.col("_country_part"), "base_units", "game_id", ["platform_id", "country_id"], "target_units").select(*keys, "base_units", "target_units")


def write_targets(sales: DataFrame, out: str, target: int = 10_000_000, year: int = 2025) -> DataFrame:
    """Store the split in the folder `out` once its parts are known to add up to the target."""
    parts = stage_table(split_target(sales, target, year), "targets")
    given = parts.agg(F.sum("target_units")).first()[0]
    if given is not None and given != target:
        raise IntegrityError(f"the parts add up to {given} instead of {target}; nothing was written")
    parts.write.parquet(out)
    return sales.sparkSession.read.schema(parts.schema).parquet(out)


def run_sales_target_split(spark: SparkSession, base: str) -> DataFrame:
    return write_targets(accepted_sales(load_star(spark, base)), work_folder(spark, "sales_targets"))
