"""One DataFrame per dashboard visual, all under the same optional `SalesFilter`.

Catalogue-only datasets (distinct titles, games per publisher) ignore sales filters, and the
genre chart reads the un-filtered genre view, as the dashboard's relationships define.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gamemart.functions.calendar import CALENDAR_END, CALENDAR_START, in_calendar
from gamemart.functions.money import REVENUE_SUM, sum_revenue, sum_units
from gamemart.operators.sales import distinct_sales
from gamemart.plans import reports
from gamemart.plans.measures import SalesFilter, game_category, measure_rollup, revenue_mom_by_month, slice_sales
from gamemart.session import work_folder
from gamemart.sources.tables import StarTables, load_star


def _sales(db: StarTables, filters: SalesFilter | None, *columns: str) -> DataFrame:
    return distinct_sales(slice_sales(db, filters).sales, *columns)


def _platform_names(db: StarTables) -> DataFrame:
    return F.broadcast(db.platforms.select("platform_id", F.col("name").alias("platform")))


def _share(col: str) -> F.Column:
    """col / its total over the (dimension-bounded) result, unrounded double; NULL at a zero total."""
    total = F.sum(col).over(Window.partitionBy())
    return F.try_divide(F.col(col).cast("double"), total.cast("double"))


def executive_kpis(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """Total revenue and units of the (filtered) sales; distinct catalogue titles and platform names."""
    sales = _sales(db, filters, "units_sold", "revenue_usd").agg(
        sum_revenue().alias("total_revenue"), sum_units().alias("total_units"),
    )
    titles = db.games.agg(F.countDistinct("title").alias("total_games"))
    platforms = db.platforms.agg(F.countDistinct("name").alias("total_platforms"))
    return sales.crossJoin(titles).crossJoin(platforms)


def platform_revenue_share(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    s = _sales(db, filters, "platform_id", "units_sold", "revenue_usd")
    agg = s.join(_platform_names(db), "platform_id").groupBy("platform").agg(
        sum_revenue().alias("revenue"), sum_units().alias("units"),
    )
    return agg.select("platform", "revenue", "units", _share("revenue").alias("revenue_share")).orderBy(
        F.col("revenue").desc_nulls_last(), "platform"
    )


def _calendar_sales(db: StarTables, filters: SalesFilter | None) -> DataFrame:
    s = _sales(db, filters, "sale_date", "revenue_usd")
    inside = in_calendar(F.col("sale_date"), CALENDAR_START, CALENDAR_END)
    return s.select(
        F.when(inside, F.year("sale_date")).alias("year"),
        F.when(inside, F.concat(F.lit("T"), F.quarter("sale_date").cast("string"))).alias("quarter"),
        "revenue_usd",
    )


def annual_revenue(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """Revenue per calendar year; sales outside the calendar fall into a NULL year."""
    return _calendar_sales(db, filters).groupBy("year").agg(sum_revenue().alias("revenue")).orderBy(
        F.col("revenue").desc_nulls_last(), "year"
    )


def revenue_by_year_quarter(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    return _calendar_sales(db, filters).groupBy("year", "quarter").agg(sum_revenue().alias("revenue")).orderBy(
        F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last()
    )


def mom_growth_by_month(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    return revenue_mom_by_month(db, filters)


def avg_sale_by_platform(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """Mean revenue per sales row (not per unit); NULL revenues left out."""
    s = _sales(db, filters, "platform_id", "revenue_usd")
    return (
        s.join(_platform_names(db), "platform_id").groupBy("platform")
        .agg(F.try_divide(F.sum("revenue_usd"), F.count("revenue_usd")).cast("double").alias("avg_sale"))
        .orderBy(F.col("avg_sale").desc_nulls_last(), "platform")
    )


def revenue_by_publisher(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """Revenue per publisher, with a NULL publisher for unknown games and games without one."""
    per_game = _sales(db, filters, "game_id", "revenue_usd").groupBy("game_id").agg(F.sum("revenue_usd").alias("r"))
    owners = db.games.select("game_id", "publisher_id").join(
        db.publishers.select("publisher_id", F.col("name").alias("publisher")), "publisher_id", "left"
    )
    return (
        per_game.join(owners, "game_id", "left").groupBy("publisher")
        .agg(F.sum("r").cast(REVENUE_SUM).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), "publisher")
    )


def games_by_publisher(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """Distinct catalogue titles per publisher, sold or not; sales filters do not apply."""
    pubs = db.publishers.select("publisher_id", F.col("name").alias("publisher"))
    return (
        db.games.select("title", "publisher_id").join(pubs, "publisher_id", "left")
        .groupBy("publisher").agg(F.countDistinct("title").alias("games"))
        .orderBy(F.col("games").desc(), "publisher")
    )


def revenue_by_genre(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """The genre view sorted by revenue; the view is not related to the slicers."""
    return reports.genre_revenue(db)


def genre_platform_matrix(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """Genre x platform revenue cells, genre totals, platform totals and a grand total.

    A sale counts fully in each of its genres in cells and genre totals; platform and grand
    totals come from the un-bridged fact so every sale counts once there. Under a genre filter only
    the chosen genres have rows, and the totals hold the sales of games with any of them.
    """
    links = reports.genre_links(db)
    if filters is not None and filters.genres is not None:
        links = links.where(F.col("genre").isin(list(filters.genres)))
    s = _sales(db, filters, "game_id", "platform_id", "revenue_usd")
    per_pg = s.groupBy("platform_id", "game_id").agg(F.sum("revenue_usd").alias("r"))
    per_pg = per_pg.join(_platform_names(db), "platform_id")
    bridged = per_pg.join(links, "game_id")
    cells = bridged.groupBy("genre", "platform").agg(F.sum("r").cast(REVENUE_SUM).alias("revenue"))
    genre_totals = bridged.groupBy("genre").agg(F.sum("r").cast(REVENUE_SUM).alias("revenue")).select(
        "genre", F.lit(None).cast("string").alias("platform"), "revenue"
    )
    platform_totals = per_pg.groupBy("platform").agg(F.sum("r").cast(REVENUE_SUM).alias("revenue")).select(
        F.lit(None).cast("string").alias("genre"), "platform", "revenue"
    )
    grand = per_pg.groupBy().agg(F.sum("r").cast(REVENUE_SUM).alias("revenue"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    ).select(F.lit(None).cast("string").alias("genre"), F.lit(None).cast("string").alias("platform"), "revenue")
    return cells.unionByName(genre_totals).unionByName(platform_totals).unionByName(grand).orderBy(
        F.col("genre").asc_nulls_last(), F.col("platform").asc_nulls_last()
    )


def country_revenue_units(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    s = _sales(db, filters, "country_id", "units_sold", "revenue_usd")
    countries = F.broadcast(db.countries.select("country_id", F.col("name").alias("country")))
    return (
        s.join(countries, "country_id").groupBy("country")
        .agg(sum_revenue().alias("revenue"), sum_units().alias("units"))
        .orderBy(F.col("units").desc_nulls_last(), "country")
    )


def revenue_by_category(db: StarTables, filters: SalesFilter | None = None) -> DataFrame:
    """Revenue and share for 'Indie' and 'Non-Indie' games, and NULL for sales of unknown games."""
    per_game = _sales(db, filters, "game_id", "revenue_usd").groupBy("game_id").agg(F.sum("revenue_usd").alias("r"))
    categories = game_category(db.games)
    agg = per_game.join(categories, "game_id", "left").groupBy("category").agg(
        F.sum("r").cast(REVENUE_SUM).alias("revenue")
    )
    return agg.select("category", "revenue", _share("revenue").alias("share"))


def top_titles(db: StarTables, filters: SalesFilter | None = None, n: int = 10) -> DataFrame:
    """Titles ranked at most n by revenue (ties kept), split by publisher, with revenue and units.

    The cut is found with a top-n sort (no global window): a title is kept when its revenue is at
    least the lowest revenue among the n highest, so titles tied at the cut all stay.
    """
    per_game = _sales(db, filters, "game_id", "units_sold", "revenue_usd").groupBy("game_id").agg(
        F.sum("revenue_usd").alias("r"), sum_units().alias("u"),
    )
    games = db.games.select("game_id", "title", "publisher_id")
    sold = per_game.join(games, "game_id")
    by_title = sold.groupBy("title").agg(F.sum("r").alias("title_revenue"))
    cut = by_title.orderBy(F.col("title_revenue").desc_nulls_last()).limit(n).agg(
        F.min("title_revenue").alias("_cut"), F.count("title_revenue").alias("_nonnull"),
    )
    keep = by_title.crossJoin(F.broadcast(cut)).where(
        (F.col("title_revenue") >= F.col("_cut")) | (F.col("title_revenue").isNull() & (F.col("_nonnull") < n))
    ).select("title")
    pubs = db.publishers.select("publisher_id", F.col("name").alias("publisher"))
    return (
        sold.join(keep, "title", "left_semi").join(pubs, "publisher_id", "left")
        .groupBy("title", "publisher")
        .agg(F.sum("r").cast(REVENUE_SUM).alias("revenue"), F.sum("u").cast("bigint").alias("units"))
        .orderBy(F.col("revenue").desc_nulls_last(), "title", "publisher")
    )


DATASETS = {
    "kpi_cards": executive_kpis,
    "revenue_by_platform": platform_revenue_share,
    "annual_revenue": annual_revenue,
    "revenue_by_year_quarter": revenue_by_year_quarter,
    "mom_growth_by_month": mom_growth_by_month,
    "avg_sale_by_platform": avg_sale_by_platform,
    "revenue_by_publisher": revenue_by_publisher,
    "games_by_publisher": games_by_publisher,
    "revenue_by_genre": revenue_by_genre,
    "genre_platform_matrix": genre_platform_matrix,
    "country_revenue_units": country_revenue_units,
    "revenue_by_category": revenue_by_category,
    "top_titles": top_titles,
    "measure_rollup": measure_rollup,
}


def refresh_datasets(db: StarTables, out: str, filters: SalesFilter | None = None) -> DataFrame:
    """Write every dashboard dataset under `out/<name>` and return (dataset, row_count).

    The sliced fact is de-duplicated once and written to `out/_fact` so all datasets read it
    instead of re-shuffling the raw feed; the written table also cuts the lineage. Dates are filtered
    on reading, because growth needs the month before the first one.
    """
    filters = filters or SalesFilter()
    dates = SalesFilter(date_from=filters.date_from, date_to=filters.date_to)
    spark = db.sales.sparkSession
    fact = distinct_sales(slice_sales(db, filters.without_dates()).sales, "sale_id", "game_id", "platform_id", "country_id",
                          "sale_date", "units_sold", "revenue_usd")
    fact.write.mode("overwrite").parquet(f"{out}/_fact")
    clean = db.with_tables(sales=spark.read.parquet(f"{out}/_fact"))
    rows = []
    for name, build in DATASETS.items():
        # The genre view is not connected to the slicers, so it always reads the whole feed.
        df = build(db) if name == "revenue_by_genre" else build(clean, replace(dates, genres=filters.genres) if name == "genre_platform_matrix" else dates)
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "dataset string, row_count bigint")


# ---------------------------------------------------------------- runners

def run_executive_kpis(spark: SparkSession, base: str) -> DataFrame:
    return executive_kpis(load_star(spark, base))


def run_platform_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    return platform_revenue_share(load_star(spark, base))


def run_annual_revenue(spark: SparkSession, base: str) -> DataFrame:
    return annual_revenue(load_star(spark, base))


def run_revenue_by_year_quarter(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_year_quarter(load_star(spark, base))


def run_avg_sale_by_platform(spark: SparkSession, base: str) -> DataFrame:
    return avg_sale_by_platform(load_star(spark, base))


def run_revenue_by_publisher(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_publisher(load_star(spark, base))


def run_games_by_publisher(spark: SparkSession, base: str) -> DataFrame:
    return games_by_publisher(load_star(spark, base))


def run_genre_platform_matrix(spark: SparkSession, base: str) -> DataFrame:
    return genre_platform_matrix(load_star(spark, base))


def run_genre_filter_matrix(spark: SparkSession, base: str) -> DataFrame:
    """The revenue matrix of a page on which three genres are picked."""
    return genre_platform_matrix(load_star(spark, base), SalesFilter(genres=("Indie", "RPG", "Strategy")))


def run_country_revenue_units(spark: SparkSession, base: str) -> DataFrame:
    return country_revenue_units(load_star(spark, base))


def run_revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_category(load_star(spark, base))


def run_top_titles(spark: SparkSession, base: str) -> DataFrame:
    return top_titles(load_star(spark, base))


def run_dashboard_datasets_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh every dataset into a new folder under the shared work folder; returns row counts."""
    return refresh_datasets(load_star(spark, base), work_folder(spark, "dashboard"))
