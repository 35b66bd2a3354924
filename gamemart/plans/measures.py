"""Dashboard measures, filters and calendars.

`SalesFilter` carries the slicers a dashboard page applies. Filters flow from the dimensions to
the fact: platform and country names select ids from fixed dimensions (broadcast), publisher
and genre names select game ids (a semi-join that adaptive execution may broadcast or split on
skew), and the date range is a plain predicate pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gamemart.functions.calendar import (
    CALENDAR_END, CALENDAR_START, MONTH_NAMES_PT_BR, in_calendar, month_name, month_spine,
)
from gamemart.functions.money import REVENUE_SUM, sum_revenue, sum_units
from gamemart.operators.sales import SALE_COLUMNS, distinct_sales, month_start
from gamemart.operators.skew import hot_keys, split_hot_join
from gamemart.sources.tables import StarTables, load_star


@dataclass(frozen=True)
class SalesFilter:
    """Optional dashboard slicers; None means no filter on that attribute. Names compare exactly."""

    genres: tuple[str, ...] | None = None
    platforms: tuple[str, ...] | None = None
    countries: tuple[str, ...] | None = None
    publishers: tuple[str, ...] | None = None
    developers: tuple[str, ...] | None = None
    titles: tuple[str, ...] | None = None
    date_from: dt.date | None = None
    date_to: dt.date | None = None

    def is_empty(self) -> bool:
        return self == SalesFilter()

    def without_dates(self) -> SalesFilter:
        return replace(self, date_from=None, date_to=None)


def slice_sales(db: StarTables, filters: SalesFilter | None = None) -> StarTables:
    """Restrict the sales feed to sales matching every filter; other tables are unchanged.

    Filters apply to the delivered rows before de-duplication. Copies of a sale agree on every
    filtered attribute, so a sale keeps all its copies or none, and the date predicate reaches
    the scan. A sale matching several genres stays one sale.
    """
    if filters is None or filters.is_empty():
        return db
    sales = db.sales
    hot: list | None = None
    by_game = any(v is not None for v in (filters.publishers, filters.developers, filters.titles))
    if by_game or filters.genres is not None:
        # Game filters join the feed on game_id; rows of games with a large share are spread out.
        hot = hot_keys(db.sales.select("game_id"), "game_id")
    if filters.date_from is not None:
        sales = sales.where(F.col("sale_date") >= F.lit(filters.date_from))
    if filters.date_to is not None:
        sales = sales.where(F.col("sale_date") <= F.lit(filters.date_to))
    if filters.platforms is not None:
        ids = db.platforms.where(F.col("name").isin(list(filters.platforms))).select("platform_id")
        sales = sales.join(F.broadcast(ids), "platform_id", "left_semi")
    if filters.countries is not None:
        ids = db.countries.where(F.col("name").isin(list(filters.countries))).select("country_id")
        sales = sales.join(F.broadcast(ids), "country_id", "left_semi")
    if by_game:
        games = db.games
        if filters.publishers is not None:
            games = games.join(db.publishers.where(F.col("name").isin(list(filters.publishers))), "publisher_id", "left_semi")
        if filters.developers is not None:
            games = games.join(db.developers.where(F.col("name").isin(list(filters.developers))), "developer_id", "left_semi")
        if filters.titles is not None:
            games = games.where(F.col("title").isin(list(filters.titles)))
        sales = split_hot_join(sales, games.select("game_id"), "game_id", "left_semi", hot, salt_source="sale_id")
    if filters.genres is not None:
        genre_ids = db.genres.where(F.col("name").isin(list(filters.genres))).select("genre_id")
        linked = db.game_genres.join(F.broadcast(genre_ids), "genre_id", "left_semi").select("game_id").distinct()
        known = linked.join(db.games.select("game_id"), "game_id", "left_semi")
        sales = split_hot_join(sales, known, "game_id", "left_semi", hot, salt_source="sale_id")
    return db.with_tables(sales=sales)


def sliced_sales(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """One row per qualifying sale with its stored columns (no `loaded_at`)."""
    return distinct_sales(slice_sales(db, filters).sales, *SALE_COLUMNS)


def game_category(games: DataFrame) -> DataFrame:
    """'Indie' when is_indie is true, else 'Non-Indie' (false and NULL alike)."""
    return games.select(
        "game_id",
        F.when(F.col("is_indie"), F.lit("Indie")).otherwise(F.lit("Non-Indie")).alias("category"),
    )


def total_revenue(db: StarTables, by: list[str] | None = None, filters: SalesFilter | None = None) -> DataFrame:
    """Sum of revenue per group of sales columns (or overall), each sale once."""
    return _measure(db, by, filters, sum_revenue().alias("total_revenue"))


def total_units(db: StarTables, by: list[str] | None = None, filters: SalesFilter | None = None) -> DataFrame:
    return _measure(db, by, filters, sum_units().alias("total_units"))


def avg_ticket(db: StarTables, by: list[str] | None = None, filters: SalesFilter | None = None) -> DataFrame:
    """Revenue / units, unrounded; NULL where units sum to 0."""
    return _measure(db, by, filters, F.try_divide(F.sum("revenue_usd"), F.sum("units_sold")).cast("double").alias("avg_ticket"))


def distinct_games_sold(db: StarTables, by: list[str] | None = None, filters: SalesFilter | None = None) -> DataFrame:
    return _measure(db, by, filters, F.countDistinct("game_id").alias("distinct_games_sold"))


def _measure(db: StarTables, by: list[str] | None, filters: SalesFilter | None, agg) -> DataFrame:
    by = by or []
    s = distinct_sales(slice_sales(db, filters).sales, *set(by) | {"game_id", "units_sold", "revenue_usd"})
    return s.groupBy(*by).agg(agg) if by else s.agg(agg)


def measure_rollup(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """Revenue, units, average ticket and distinct games per platform and year, per platform, and overall.

    The fact is first reduced to one row per (platform, year, game) with partial aggregation,
    so the three-level rollup and its exact distinct counts run on that small table.
    """
    s = distinct_sales(slice_sales(db, filters).sales, "game_id", "platform_id", "sale_date", "units_sold", "revenue_usd")
    platforms = F.broadcast(db.platforms.select("platform_id", F.col("name").alias("platform")))
    per_game = (
        s.join(platforms, "platform_id")
        .groupBy("platform", F.year("sale_date").alias("year"), "game_id")
        .agg(sum_units().alias("u"), F.sum("revenue_usd").alias("r"))
    )
    rolled = per_game.rollup("platform", "year").agg(
        F.sum("r").cast(REVENUE_SUM).alias("total_revenue"),
        F.sum("u").cast("bigint").alias("total_units"),
        F.countDistinct("game_id").alias("distinct_games_sold"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "platform").otherwise("total")
    return rolled.select(
        level.alias("level"), "platform", "year", "total_revenue", "total_units",
        F.try_divide(F.col("total_revenue"), F.col("total_units")).cast("double").alias("avg_ticket"),
        "distinct_games_sold",
    )


def revenue_prev_month(db: StarTables, filters: SalesFilter | None = None,
                       start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Revenue of each calendar month beside that of the calendar month before it (within the calendar).

    A date filter chooses the months it touches; their figures are those of the whole months, and the
    month before counts even where it lies outside the filter.
    """
    filters = filters or SalesFilter()
    spark = db.sales.sparkSession
    s = distinct_sales(slice_sales(db, filters.without_dates()).sales, "sale_date", "revenue_usd").where(
        in_calendar(F.col("sale_date"), start, end)
    )
    monthly = s.groupBy(month_start("sale_date").alias("month")).agg(sum_revenue().alias("revenue"))
    months = month_spine(spark, start, end).join(monthly, "month", "left")
    # One row per calendar month: bounded by the calendar, not by the fact.
    prev_month = F.lag("revenue").over(Window.orderBy("month"))
    out = months.select("month", "revenue", prev_month.cast(REVENUE_SUM).alias("revenue_prev_month"))
    if filters.date_from is not None:
        out = out.where(F.col("month") >= F.lit(filters.date_from.replace(day=1)))
    if filters.date_to is not None:
        out = out.where(F.col("month") <= F.lit(filters.date_to))
    return out


def revenue_mom_by_month(db: StarTables, filters: SalesFilter | None = None,
                         names: tuple[str, ...] = MONTH_NAMES_PT_BR) -> DataFrame:
    """Month-over-month change as a fraction per year and month; -1 for an empty month after sales."""
    m = revenue_prev_month(db, filters)
    change = F.try_divide(
        (F.coalesce(F.col("revenue"), F.lit(0)) - F.col("revenue_prev_month")).cast("double"), F.col("revenue_prev_month").cast("double"),
    )
    return m.select(
        F.year("month").alias("year"),
        F.month("month").alias("month_number"),
        month_name(F.month("month"), names).alias("month_name"),
        change.alias("revenue_mom"),
    ).orderBy("year", "month_number")


def release_date_hierarchy(games: DataFrame, names: tuple[str, ...] = MONTH_NAMES_PT_BR) -> DataFrame:
    """Day calendars padded to whole years around games.release_date and the date of games.created_at."""
    sources = games.select(
        F.explode(F.array(
            F.struct(F.lit("release_date").alias("source"), F.col("release_date").alias("d")),
            F.struct(F.lit("created_at").alias("source"), F.to_date("created_at").alias("d")),
        )).alias("x")
    ).select("x.*")
    bounds = sources.groupBy("source").agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(
        "source",
        F.explode(F.sequence(
            F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
            F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
            F.expr("interval 1 day"),
        )).alias("date"),
    )
    d = F.col("date")
    return days.select(
        "source", "date", F.year(d).alias("year"), F.quarter(d).alias("quarter_no"),
        F.concat(F.lit("Qtr "), F.quarter(d).cast("string")).alias("quarter"),
        F.month(d).alias("month_no"), month_name(F.month(d), names).alias("month_name"),
        F.dayofmonth(d).alias("day"),
    )


# ---------------------------------------------------------------- runners

def run_measure_rollup(spark: SparkSession, base: str) -> DataFrame:
    return measure_rollup(load_star(spark, base))


def run_revenue_prev_month(spark: SparkSession, base: str) -> DataFrame:
    return revenue_prev_month(load_star(spark, base))


def run_revenue_mom_by_month(spark: SparkSession, base: str) -> DataFrame:
    return revenue_mom_by_month(load_star(spark, base))


def run_game_category(spark: SparkSession, base: str) -> DataFrame:
    return game_category(load_star(spark, base).games)


def run_release_date_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    return release_date_hierarchy(load_star(spark, base).games)


# A representative page selection: two genres over eighteen months.
EXAMPLE_SLICE = SalesFilter(genres=("Action", "Indie"), date_from=dt.date(2024, 1, 1), date_to=dt.date(2025, 6, 30))


def run_sliced_sales(spark: SparkSession, base: str) -> DataFrame:
    """The sales behind a page filtered to the example selection, each sale once."""
    return sliced_sales(load_star(spark, base), EXAMPLE_SLICE)
