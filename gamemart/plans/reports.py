"""The ten business reports and the three reporting views over the star schema.

Every report counts each `sale_id` once and follows the same plan shape: de-duplicate the
projected sales columns, aggregate to the grain of the smallest dimension key involved (platform,
country, game, month), and only then join dimensions. Fixed dimensions (platforms, countries,
genres) are broadcast; games and companies grow with the data and are joined after the fact has
been reduced to one row per game, so no join ever sees the fact at row grain except the
executive view, which needs it by definition and relies on adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gamemart.functions.money import REVENUE_SUM, ratio_half_up, sum_revenue, sum_units
from gamemart.operators.ranking import with_rank
from gamemart.operators.sales import distinct_sales, month_start, quarter_start
from gamemart.operators.skew import hot_keys, split_hot_join
from gamemart.sources.tables import StarTables, load_star


# ---------------------------------------------------------------- shared building blocks

def sales_by_game(db: StarTables) -> DataFrame:
    """Per game_id: total_units, total_revenue and sale_rows (each sale once)."""
    s = distinct_sales(db.sales, "game_id", "units_sold", "revenue_usd")
    return s.groupBy("game_id").agg(
        sum_units().alias("total_units"),
        sum_revenue().alias("total_revenue"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def genre_links(db: StarTables) -> DataFrame:
    """Distinct (game_id, genre) pairs for known games; repeated links collapse."""
    known = db.games.select("game_id").where(F.col("game_id").isNotNull())
    return (
        db.game_genres.select("game_id", "genre_id").distinct()
        .join(known, "game_id", "left_semi")
        .join(db.genres.select("genre_id", F.col("name").alias("genre")), "genre_id")
        .select("game_id", "genre_id", "genre")
    )


def _platform_names(db: StarTables) -> DataFrame:
    return F.broadcast(db.platforms.select("platform_id", F.col("name").alias("platform")))


# ---------------------------------------------------------------- reports

def platform_revenue(db: StarTables) -> DataFrame:
    """Units, revenue and average price per unit for each platform, revenue descending."""
    s = distinct_sales(db.sales, "platform_id", "units_sold", "revenue_usd")
    agg = (
        s.join(_platform_names(db), "platform_id")
        .groupBy("platform")
        .agg(sum_units().alias("total_units"), sum_revenue().alias("total_revenue"))
    )
    return agg.select(
        "platform", "total_units", "total_revenue",
        ratio_half_up("total_revenue", "total_units").alias("avg_price_per_unit"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "platform")


def top_publishers(db: StarTables, n: int = 20) -> DataFrame:
    """The n publishers with the most revenue; games_published counts only games with sales."""
    per_game = sales_by_game(db)
    owners = db.games.select("game_id", "publisher_id").where(F.col("publisher_id").isNotNull())
    pubs = db.publishers.select("publisher_id", F.col("name").alias("publisher"))
    agg = (
        per_game.join(owners, "game_id").join(pubs, "publisher_id")
        .groupBy("publisher")
        .agg(
            F.countDistinct("game_id").alias("games_published"),
            F.sum("total_units").cast("bigint").alias("total_units"),
            F.sum("total_revenue").cast(REVENUE_SUM).alias("total_revenue"),
        )
    )
    return (
        agg.select(
            "publisher", "games_published", "total_units", "total_revenue",
            ratio_half_up("total_revenue", "games_published").alias("avg_revenue_per_game"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("publisher").asc())
        .limit(n)
    )


def top_genre_per_platform(db: StarTables) -> DataFrame:
    """Best genre per platform by revenue, keeping ties; each sale counts for every genre of its game."""
    s = distinct_sales(db.sales, "game_id", "platform_id", "revenue_usd")
    per_game = s.groupBy("platform_id", "game_id").agg(F.sum("revenue_usd").alias("revenue"))
    cells = (
        per_game.join(genre_links(db), "game_id")
        .join(_platform_names(db), "platform_id")
        .groupBy("platform", "genre")
        .agg(F.sum("revenue").cast(REVENUE_SUM).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    # One row per platform and genre: bounded by two fixed dimensions.
    best = F.max("revenue").over(Window.partitionBy("platform"))
    return (
        cells.withColumn("_best", best).where(F.col("revenue") == F.col("_best"))
        .select("platform", "genre", "revenue")
        .orderBy(F.col("revenue").desc(), "platform", "genre")
    )


def country_revenue_share(db: StarTables) -> DataFrame:
    """Units, revenue and percent of all revenue per country."""
    s = distinct_sales(db.sales, "country_id", "units_sold", "revenue_usd")
    countries = F.broadcast(db.countries.select("country_id", F.col("name").alias("country"), "region"))
    agg = (
        s.join(countries, "country_id")
        .groupBy("country", "region")
        .agg(sum_units().alias("total_units"), sum_revenue().alias("total_revenue"))
    )
    # One row per country: the unpartitioned total is bounded by the country dimension.
    grand = F.sum("total_revenue").over(Window.partitionBy())
    pct = F.round(F.try_divide(F.col("total_revenue") * F.lit(100), grand), 2).cast("decimal(7,2)")
    return agg.select(
        "country", "region", "total_units", "total_revenue", pct.alias("pct_of_total_revenue"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "country")


def quarterly_revenue(db: StarTables) -> DataFrame:
    """Units and revenue per calendar quarter with sales, in date order."""
    s = distinct_sales(db.sales, "sale_date", "units_sold", "revenue_usd")
    agg = s.groupBy(quarter_start("sale_date").alias("quarter_start")).agg(
        sum_units().alias("total_units"), sum_revenue().alias("total_revenue"),
    )
    return agg.select(
        "quarter_start",
        F.year("quarter_start").alias("year"),
        F.quarter("quarter_start").alias("quarter"),
        "total_units", "total_revenue",
    ).orderBy("quarter_start")


def monthly_revenue(db: StarTables) -> DataFrame:
    """Revenue and units per calendar month with sales."""
    s = distinct_sales(db.sales, "sale_date", "units_sold", "revenue_usd")
    return s.groupBy(month_start("sale_date").alias("month")).agg(
        sum_revenue().alias("revenue"), sum_units().alias("units"),
    )


def monthly_growth(db: StarTables) -> DataFrame:
    """Revenue per month and percent change from the previous month that has sales."""
    months = monthly_revenue(db)
    # One row per month with sales: bounded by the calendar span, not by the fact.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    with_prev = months.select("month", "revenue", prev.alias("prev_month_revenue"))
    growth = F.round(
        F.try_divide((F.col("revenue") - F.col("prev_month_revenue")) * F.lit(100), F.col("prev_month_revenue")), 2,
    ).cast("decimal(18,2)")
    return with_prev.select(
        "month", "revenue", F.col("prev_month_revenue").cast(REVENUE_SUM).alias("prev_month_revenue"),
        growth.alias("mom_growth_pct"),
    ).orderBy("month")


def average_ticket(db: StarTables) -> DataFrame:
    """Revenue per unit overall and per platform in one list, average descending with NULLs first.

    Both branches come from one aggregate by platform_id, so the fact is read once.
    """
    s = distinct_sales(db.sales, "platform_id", "units_sold", "revenue_usd")
    by_platform = s.groupBy("platform_id").agg(
        sum_units().alias("units"), sum_revenue().alias("revenue"),
    )
    overall = by_platform.agg(
        F.sum("units").alias("units"), F.sum("revenue").cast(REVENUE_SUM).alias("revenue"),
    ).select(F.lit("Overall").alias("scope"), "units", "revenue")
    per_platform = (
        by_platform.join(_platform_names(db), "platform_id")
        .groupBy("platform")
        .agg(F.sum("units").alias("units"), F.sum("revenue").cast(REVENUE_SUM).alias("revenue"))
        .select(F.col("platform").alias("scope"), "units", "revenue")
    )
    return (
        overall.unionByName(per_platform)
        .select("scope", ratio_half_up("revenue", "units").alias("avg_ticket"))
        .orderBy(F.col("avg_ticket").desc_nulls_first(), "scope")
    )


def game_genre_lists(db: StarTables) -> DataFrame:
    """Per known game with genres: its distinct genre names sorted by code point, joined by ', '."""
    return genre_links(db).groupBy("game_id").agg(
        F.array_join(F.array_sort(F.collect_set("genre")), ", ").alias("genres"),
    )


def top_games(db: StarTables, n: int = 10) -> DataFrame:
    """The n top-earning (title, publisher, genres, price, review) groups with units and revenue."""
    per_game = sales_by_game(db)
    games = db.games.select("game_id", "title", "publisher_id", "base_price_usd", "positive_review_pct")
    pubs = db.publishers.select("publisher_id", F.col("name").alias("publisher"))
    rows = (
        per_game.join(games, "game_id")
        .join(pubs, "publisher_id")
        .join(game_genre_lists(db), "game_id", "left")
    )
    keys = ["title", "publisher", "genres", "base_price_usd", "positive_review_pct"]
    grouped = rows.groupBy(*keys).agg(
        F.sum("total_units").cast("bigint").alias("total_units"),
        F.sum("total_revenue").cast(REVENUE_SUM).alias("total_revenue"),
    )
    return grouped.orderBy(
        F.col("total_revenue").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]
    ).limit(n)


def indie_comparison(db: StarTables) -> DataFrame:
    """Indie against non-indie games; review score averages over sales rows, not games.

    Grouping is on the stored flag, so false and NULL give two separate 'Non-Indie' rows.
    """
    per_game = sales_by_game(db)
    games = db.games.select("game_id", "is_indie", "positive_review_pct")
    rows = per_game.join(games, "game_id")
    reviewed_rows = F.when(F.col("positive_review_pct").isNotNull(), F.col("sale_rows"))
    agg = rows.groupBy("is_indie").agg(
        F.count(F.lit(1)).alias("games_count"),
        F.sum("total_units").cast("bigint").alias("total_units"),
        F.sum("total_revenue").cast(REVENUE_SUM).alias("total_revenue"),
        F.sum(F.col("positive_review_pct").cast("decimal(38,2)") * F.col("sale_rows")).alias("_review_weighted"),
        F.sum(reviewed_rows).alias("_reviewed_rows"),
    )
    return agg.select(
        F.when(F.col("is_indie"), F.lit("Indie")).otherwise(F.lit("Non-Indie")).alias("category"),
        "games_count", "total_units", "total_revenue",
        ratio_half_up("_review_weighted", "_reviewed_rows", 1, "decimal(6,1)").alias("avg_review_score"),
        ratio_half_up("total_revenue", "games_count").alias("avg_revenue_per_game"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "category")


def underrated_games(db: StarTables, min_review: float = 90, n: int = 10) -> DataFrame:
    """Games reviewed at least `min_review` whose revenue ranks lowest among all reviewed games with sales.

    The percentile is ranked over every reviewed game first and filtered afterwards, with an
    exact distributed rank rather than a one-task window over the catalogue.
    """
    per_game = sales_by_game(db).select("game_id", "total_revenue")
    games = db.games.select("game_id", "title", "positive_review_pct").where(F.col("positive_review_pct").isNotNull())
    # One row per reviewed game, read three times (quantile bounds, ranks, count): written once to
    # the shared checkpoint folder instead of re-running the de-duplication of the feed each time.
    reviewed = per_game.join(games, "game_id").checkpoint(eager=True)
    ranked = with_rank(reviewed, "total_revenue", ascending=True, nulls_last=True)
    total = reviewed.agg(F.count(F.lit(1)).alias("_count"))
    pct = F.when(F.col("_count") <= 1, F.lit(0)).otherwise(
        F.round((F.col("rank") - 1).cast("decimal(20,0)") / (F.col("_count") - 1).cast("decimal(20,0)"), 2)
    ).cast("decimal(3,2)")
    return (
        ranked.crossJoin(F.broadcast(total))
        .where(F.col("positive_review_pct") >= F.lit(min_review))
        .select("game_id", "title", "positive_review_pct", "total_revenue", pct.alias("revenue_percentile"))
        .orderBy("revenue_percentile", F.col("total_revenue").asc_nulls_last(), "game_id")
        .limit(n)
        .drop("game_id")
    )


# ---------------------------------------------------------------- views

def executive_sale_rows(db: StarTables) -> DataFrame:
    """One wide row per sale whose game, platform, country and publisher exist; nothing aggregated."""
    s = distinct_sales(db.sales, "game_id", "platform_id", "country_id", "sale_date", "units_sold", "revenue_usd")
    games = db.games.select("game_id", F.col("title").alias("game_title"), "publisher_id", "is_indie", "positive_review_pct")
    pubs = db.publishers.select("publisher_id", F.col("name").alias("publisher"))
    countries = F.broadcast(db.countries.select("country_id", F.col("name").alias("country")))
    # The only join at sale grain with a growing dimension: rows of games holding a large share of
    # the feed are spread over several tasks instead of one.
    hot = hot_keys(db.sales.select("game_id"), "game_id")
    located = s.join(_platform_names(db), "platform_id").join(countries, "country_id")
    return (
        split_hot_join(located, games.join(pubs, "publisher_id"), "game_id", "inner", hot, salt_source="sale_id")
        .select(
            month_start("sale_date").alias("month"), "platform", "country", "game_title", "publisher",
            "is_indie", "positive_review_pct", "units_sold", "revenue_usd",
        )
    )


def platform_quarter_performance(db: StarTables) -> DataFrame:
    """Units, revenue and distinct games sold per platform and calendar quarter."""
    s = distinct_sales(db.sales, "game_id", "platform_id", "sale_date", "units_sold", "revenue_usd")
    return (
        s.join(_platform_names(db), "platform_id")
        .groupBy("platform", quarter_start("sale_date").alias("quarter"))
        .agg(
            sum_units().alias("units_sold"),
            sum_revenue().alias("revenue"),
            F.countDistinct("game_id").alias("distinct_games_sold"),
        )
    )


def genre_revenue(db: StarTables) -> DataFrame:
    """Revenue and units per genre; a sale counts in full for every genre of its game."""
    per_game = sales_by_game(db)
    return (
        per_game.join(genre_links(db), "game_id")
        .groupBy("genre")
        .agg(
            F.sum("total_revenue").cast(REVENUE_SUM).alias("revenue_usd"),
            F.sum("total_units").cast("bigint").alias("units_sold"),
        )
        .orderBy(F.col("revenue_usd").desc_nulls_last(), "genre")
    )


REPORTS = {
    "platform_revenue": platform_revenue,
    "top_publishers": top_publishers,
    "top_genre_per_platform": top_genre_per_platform,
    "country_revenue_share": country_revenue_share,
    "quarterly_revenue": quarterly_revenue,
    "monthly_growth": monthly_growth,
    "average_ticket": average_ticket,
    "top_games": top_games,
    "indie_comparison": indie_comparison,
    "underrated_games": underrated_games,
}

# ---------------------------------------------------------------- runners over a folder of tables

def run_platform_revenue(spark: SparkSession, base: str) -> DataFrame:
    return platform_revenue(load_star(spark, base))


def run_top_publishers(spark: SparkSession, base: str) -> DataFrame:
    return top_publishers(load_star(spark, base))


def run_top_genre_per_platform(spark: SparkSession, base: str) -> DataFrame:
    return top_genre_per_platform(load_star(spark, base))


def run_country_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    return country_revenue_share(load_star(spark, base))


def run_quarterly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return quarterly_revenue(load_star(spark, base))


def run_monthly_growth(spark: SparkSession, base: str) -> DataFrame:
    return monthly_growth(load_star(spark, base))


def run_average_ticket(spark: SparkSession, base: str) -> DataFrame:
    return average_ticket(load_star(spark, base))


def run_top_games(spark: SparkSession, base: str) -> DataFrame:
    return top_games(load_star(spark, base))


def run_indie_comparison(spark: SparkSession, base: str) -> DataFrame:
    return indie_comparison(load_star(spark, base))


def run_underrated_games(spark: SparkSession, base: str) -> DataFrame:
    return underrated_games(load_star(spark, base))


def run_executive_sale_rows(spark: SparkSession, base: str) -> DataFrame:
    return executive_sale_rows(load_star(spark, base))


def run_platform_quarter_performance(spark: SparkSession, base: str) -> DataFrame:
    return platform_quarter_performance(load_star(spark, base))


def run_genre_revenue(spark: SparkSession, base: str) -> DataFrame:
    return genre_revenue(load_star(spark, base))


def publisher_quarter_share(db: StarTables) -> DataFrame:
    """Each publisher's revenue per calendar quarter, its share of that quarter's revenue from
    sales of published games, and its rank in the quarter (ties share the smallest rank).

    Sales are reduced to one row per (game, quarter) before games and publishers are joined;
    the window runs per quarter over that quarter's publishers only.
    """
    s = distinct_sales(db.sales, "game_id", "sale_date", "revenue_usd")
    per_game = s.groupBy("game_id", quarter_start("sale_date").alias("quarter")).agg(F.sum("revenue_usd").alias("r"))
    owners = db.games.select("game_id", "publisher_id").where(F.col("publisher_id").isNotNull())
    pubs = db.publishers.select("publisher_id", F.col("name").alias("publisher"))
    agg = (
        per_game.join(owners, "game_id").join(pubs, "publisher_id")
        .groupBy("quarter", "publisher").agg(F.sum("r").cast(REVENUE_SUM).alias("revenue"))
    )
    in_quarter = Window.partitionBy("quarter")
    share = F.try_divide(F.col("revenue"), F.sum("revenue").over(in_quarter)).cast("double")
    rank = F.rank().over(in_quarter.orderBy(F.col("revenue").desc_nulls_last()))
    return agg.select("quarter", "publisher", "revenue", share.alias("revenue_share"), rank.alias("quarter_rank"))


def run_publisher_quarter_share(spark: SparkSession, base: str) -> DataFrame:
    return publisher_quarter_share(load_star(spark, base))
