"""Exact numbers of distinct games sold, for any platforms and months, from stored bitmaps.

A distinct count can't be added up, but sets can be joined. The games sold on a platform in a month are stored as
bitmaps, in pieces of 32,768 ids. Coarser counts join these and never read the sales again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamemart.operators.sales import month_start
from gamemart.plans.fact_reports import accepted_sales
from gamemart.session import work_folder
from gamemart.sources.tables import load_star
from gamemart.sources.warehouse import Warehouse

GAME_SETS = T.StructType([
    T.StructField("platform_id", T.LongType()), T.StructField("month", T.DateType()), T.StructField("piece", T.LongType()), T.StructField("games", T.BinaryType()),
])


def game_sets(sales: DataFrame) -> DataFrame:
    """The games sold on each platform in each month, as bitmaps. Each task joins its own games before the shuffle."""
    return sales.groupBy("platform_id", month_start("sale_date").alias("month"), F.bitmap_bucket_number("game_id").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("game_id")).alias("games"))


def add_game_sets(wh: Warehouse, sales: DataFrame) -> DataFrame:
    """Add sales to the stored sets and return all of them. Sales that were added before change nothing."""
    wh.commit({"game_sets": ("append", game_sets(sales))}, {"load": "game_sets"})
    return wh.read("game_sets", schema=GAME_SETS)


def count_games(sets: DataFrame, *by: str) -> DataFrame:
    """Distinct games in `sets` per value of `by`, as `n_games`."""
    return sets.groupBy(*by, "piece").agg(F.bitmap_or_agg("games").alias("games")).groupBy(*by).agg(F.sum(F.bitmap_count("games")).alias("n_games"))


def active_games(sets: DataFrame, platforms: DataFrame, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Per platform and month from `first` to `last`: distinct games sold in the month, in the twelve months up
    to its end, and ever since. A NULL platform_id stands for all platforms together."""
    month_list = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    both = sets.where(F.col("month") <= F.lit(last)).withColumn("platform_id", F.explode(F.array("platform_id", F.lit(None).cast("bigint"))))

    def over(name: str, months: int | None) -> DataFrame:
        """Counts over the `months` months up to each one, or all of them."""
        until = F.lit(last) if months is None else F.least(F.lit(last), F.add_months("month", months - 1))
        begin = F.greatest("month", F.lit(first))
        reached = both.where(begin <= until).withColumn("month", F.explode(F.sequence(begin, until, F.expr("interval 1 month"))))
        return count_games(reached, "platform_id", "month").withColumnRenamed("n_games", name)

    all_platforms = platforms.select("platform_id").unionByName(platforms.sparkSession.createDataFrame([(None,)], "platform_id bigint"))
    out = all_platforms.select("platform_id", F.explode(month_list).alias("month"))
    names = {"games_in_month": 1, "games_last_12_months": 12, "games_to_date": None}
    for name, months in names.items():
        counts = over(name, months).withColumnsRenamed({"platform_id": "_platform", "month": "_month"})
        out = out.join(counts, F.col("platform_id").eqNullSafe(F.col("_platform")) & (F.col("month") == F.col("_month")), "left").drop("_platform", "_month")
    return out.select("platform_id", "month", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])


def run_active_games(spark: SparkSession, base: str) -> DataFrame:
    """Store the sets of games sold and count them for every platform and month of the dashboard's calendar."""
    db = load_star(spark, base)
    return active_games(add_game_sets(Warehouse.empty(spark, work_folder(spark, "active_games")), accepted_sales(db)), db.platforms)
