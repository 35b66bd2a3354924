"""Reports on accepted sales: the rows that the fact reload keeps, each sale once.

Every job first reduces the accepted sales to the grain of the keys it needs (game, platform, country,
month or day) and only then joins names, so games with a large share of all sales cost no more than others.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gamemart.functions.calendar import CALENDAR_END, CALENDAR_START, dim_date, in_calendar
from gamemart.functions.money import REVENUE_SUM, sum_revenue, sum_units
from gamemart.operators.ranking import with_position, with_running_total
from gamemart.operators.sales import earliest_copies, month_start, quarter_start
from gamemart.operators.skew import hot_keys
from gamemart.plans import dashboard, measures, reports
from gamemart.plans.integrity import IntegrityError
from gamemart.plans.loads import SALES_PER_TASK, reload_sales_fact, sale_rejection
from gamemart.session import shuffle_partitions_for, work_folder
from gamemart.sources.tables import StarTables, load_star
from gamemart.sources.warehouse import Warehouse


def accepted_sales(db: StarTables) -> DataFrame:
    """One row per sale that breaks no constraint of the fact. A stored fact is returned as it is."""
    if "loaded_at" not in db.sales.columns:
        return db.sales
    hot = hot_keys(db.sales.select("game_id"), "game_id")
    return sale_rejection(db.games, db.platforms, db.countries, earliest_copies(db.sales), hot).where("reason is null").drop("reason", "loaded_at")


def _ratio(a: str | Column, b: str | Column) -> Column:
    """a / b as an unrounded double; NULL at a zero divisor."""
    number = lambda c: (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.try_divide(number(a), number(b))


# ---------------------------------------------------------------- monthly fact

MONTHLY_FACT = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("platform_id", T.LongType()), T.StructField("country_id", T.LongType()),
    T.StructField("month", T.DateType()), T.StructField("units_sold", T.LongType()),
    T.StructField("revenue_usd", T.DecimalType(24, 2)), T.StructField("sales_count", T.LongType()),
])


def monthly_sales_fact(db: StarTables, wh: Warehouse) -> DataFrame:
    """Write one row per game, platform, country and month, partitioned by month.

    The table is published only when its units, revenue and number of sales equal those of the
    accepted sales.
    """
    path = f"{wh.root}/_staging/v={wh.version(refresh=True) + 1:08d}/accepted"
    accepted_sales(db).write.mode("overwrite").parquet(path)
    accepted = wh.spark.read.parquet(path)
    monthly = accepted.groupBy("game_id", "platform_id", "country_id", month_start("sale_date").alias("month")).agg(
        sum_units().alias("units_sold"), sum_revenue().alias("revenue_usd"), F.count(F.lit(1)).alias("sales_count"))
    version = wh.stage({"monthly_sales": ("replace", monthly.repartition("month", F.pmod(F.xxhash64("game_id"), F.lit(8))))}, {"monthly_sales": ["month"]})
    written = wh.staged("monthly_sales", version, MONTHLY_FACT)
    want = accepted.agg(sum_units(), sum_revenue(), F.count(F.lit(1))).first()
    got = written.agg(sum_units(), sum_revenue(), F.coalesce(F.sum("sales_count"), F.lit(0))).first()
    if tuple(want) != tuple(got):
        raise IntegrityError(f"monthly fact holds {tuple(got)}, the accepted sales {tuple(want)}")
    wh.publish(version, {"monthly_sales": "replace"}, {"load": "monthly_sales"})
    return written


# ---------------------------------------------------------------- reports

def dashboard_calendar(db: StarTables, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Each calendar day with its revenue and units, and one row without a date for sales outside the calendar."""
    day = F.when(in_calendar(F.col("sale_date"), start, end), F.col("sale_date"))
    totals = accepted_sales(db).groupBy(day.alias("date")).agg(sum_revenue().alias("revenue"), sum_units().alias("units"))
    return dim_date(db.sales.sparkSession, start, end).join(totals, "date", "full")


def publisher_net_revenue(db: StarTables) -> DataFrame:
    """Gross revenue per publisher and platform, and what is left after the platform's cut (NULL where that is unknown)."""
    sold = accepted_sales(db).groupBy("game_id", "platform_id").agg(sum_revenue().alias("r"))
    platforms = F.broadcast(db.platforms.select("platform_id", F.col("name").alias("platform"), (100 - F.col("revenue_cut_pct")).alias("kept_pct")))
    owners = db.games.select("game_id", "publisher_id").join(db.publishers.select("publisher_id", F.col("name").alias("publisher")), "publisher_id", "left")
    out = sold.join(owners, "game_id").join(platforms, "platform_id").groupBy("publisher", "platform").agg(
        F.sum("r").cast(REVENUE_SUM).alias("gross_revenue"),
        F.when(F.count("kept_pct") == F.count(F.lit(1)), F.sum(F.col("r") * F.col("kept_pct"))).cast("decimal(32,4)").alias("hundredfold"))
    return out.select("publisher", "platform", "gross_revenue", F.round(F.col("hundredfold") * F.lit(Decimal("0.01")), 2).cast(REVENUE_SUM).alias("net_revenue"))


def release_cohort_revenue(db: StarTables) -> DataFrame:
    """Units and revenue by months since release, for games grouped by release quarter, with running revenue."""
    sold = accepted_sales(db).groupBy("game_id", month_start("sale_date").alias("month")).agg(sum_units().alias("u"), sum_revenue().alias("r"))
    released = db.games.where("release_date is not null").select("game_id", "release_date")
    age = 12 * (F.year("month") - F.year("release_date")) + F.month("month") - F.month("release_date")
    cells = sold.join(released, "game_id").groupBy(quarter_start("release_date").alias("cohort"), age.cast("int").alias("months_since_release")).agg(
        F.countDistinct("game_id").alias("games_sold"), F.sum("u").alias("units"), F.sum("r").cast(REVENUE_SUM).alias("revenue"))
    # a cohort has one row per month, however many games it holds
    so_far = Window.partitionBy("cohort").orderBy("months_since_release").rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast(REVENUE_SUM))


def revenue_concentration(db: StarTables) -> DataFrame:
    """Every sold game by revenue, best first, with the share of all revenue that it and better games earn."""
    sold = accepted_sales(db).groupBy("game_id").agg(sum_revenue().alias("revenue"))
    games = sold.join(db.games.select("game_id", "title"), "game_id").withColumn("_low", -F.col("revenue"))
    ranked = with_running_total(with_position(games, ["_low", "game_id"], position_col="revenue_rank"), ["revenue_rank"], "revenue", total_col="_so_far")
    total = ranked.agg(F.sum("revenue").alias("_all"))
    return ranked.crossJoin(F.broadcast(total)).select("game_id", "title", "revenue", "revenue_rank", _ratio("_so_far", "_all").alias("cumulative_share"))


def developer_growth(db: StarTables, developers: tuple[str, ...] | None = None, titles: tuple[str, ...] | None = None,
                     first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Revenue per developer and month beside the month before, for months from `first` to `last`.

    The month before counts even where it lies outside the range, so a narrower range changes no row.
    """
    sales = accepted_sales(db).where(in_calendar(F.col("sale_date")))
    sold = sales.groupBy("game_id", month_start("sale_date").alias("month")).agg(sum_revenue().alias("r"))
    games = db.games.select("game_id", "title", "developer_id").join(db.developers.select("developer_id", F.col("name").alias("developer")), "developer_id", "left")
    if developers is not None:
        games = games.where(F.col("developer").isin(list(developers)))
    if titles is not None:
        games = games.where(F.col("title").isin(list(titles)))
    # each month's revenue counts for the month itself and as the previous one of the next month
    none = F.lit(None).cast(REVENUE_SUM)
    both = F.array(
        F.struct(F.col("month").alias("month"), F.col("r").alias("now"), none.alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("now"), F.col("r").alias("before")))
    months = sold.join(games, "game_id").select("developer", F.inline(both)).where(F.col("month").between(F.lit(first), F.lit(last)))
    out = months.groupBy("developer", "month").agg(
        F.sum("now").cast(REVENUE_SUM).alias("revenue"), F.sum("before").cast(REVENUE_SUM).alias("revenue_prev_month"))
    change = F.coalesce(F.col("revenue"), F.lit(0)) - F.col("revenue_prev_month")
    return out.withColumn("revenue_mom", _ratio(change, "revenue_prev_month"))


# ---------------------------------------------------------------- measures by any dimension

DIMENSIONS = ("title", "publisher", "developer", "genre", "category", "platform", "country", "region")


def sales_cells(db: StarTables, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Accepted sales summed per game, platform and country, with the names of all dimensions but genre."""
    sales = accepted_sales(db)
    if date_from is not None:
        sales = sales.where(F.col("sale_date") >= F.lit(date_from))
    if date_to is not None:
        sales = sales.where(F.col("sale_date") <= F.lit(date_to))
    cells = sales.groupBy("game_id", "platform_id", "country_id").agg(sum_revenue().alias("r"), sum_units().alias("u"))
    name = lambda table, key, column: table.select(key, F.col("name").alias(column))
    games = (
        db.games.select("game_id", "title", "publisher_id", "developer_id").join(measures.game_category(db.games), "game_id")
        .join(name(db.publishers, "publisher_id", "publisher"), "publisher_id", "left").join(name(db.developers, "developer_id", "developer"), "developer_id", "left")
    )
    return (
        cells.join(games, "game_id").join(F.broadcast(name(db.platforms, "platform_id", "platform")), "platform_id")
        .join(F.broadcast(db.countries.select("country_id", F.col("name").alias("country"), "region")), "country_id")
        .select("game_id", "title", "publisher", "developer", "category", "platform", "country", "region", "r", "u")
    )


def measures_by(db: StarTables, cells: DataFrame, groups: tuple[str, ...], members: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Revenue, units, average ticket and distinct games for any combination of dimensions.

    `members` keeps only the named members of a dimension. Grouped by genre, a sale counts in full for
    each genre of its game; a genre filter alone counts it once.
    """
    links = reports.genre_links(db).select("game_id", "genre").distinct()
    for dimension, names in (members or {}).items():
        if dimension == "genre":
            links = links.where(F.col("genre").isin(list(names)))
            cells = cells.join(links.select("game_id").distinct(), "game_id", "left_semi")
        else:
            cells = cells.where(F.col(dimension).isin(list(names)))
    if "genre" in groups:
        cells = cells.join(links, "game_id")
    out = cells.groupBy(*groups).agg(
        F.sum("r").cast(REVENUE_SUM).alias("total_revenue"), F.sum("u").alias("total_units"), F.countDistinct("game_id").alias("distinct_games_sold"))
    return out.select(*groups, "total_revenue", "total_units", _ratio("total_revenue", "total_units").alias("avg_ticket"), "distinct_games_sold")


def measures_by_dimension(db: StarTables, path: str) -> DataFrame:
    """The measures of every member of each dimension, and of all sales; the summed sales are stored at `path` and read once for each."""
    sales_cells(db).write.parquet(path)
    cells = db.sales.sparkSession.read.parquet(path)
    out = measures_by(db, cells, ()).select(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("member"), "*")
    for dimension in DIMENSIONS:
        out = out.unionByName(measures_by(db, cells, (dimension,)).withColumnRenamed(dimension, "member").withColumn("dimension", F.lit(dimension)))
    return out


# ---------------------------------------------------------------- all reports from the stored fact

FACT_REPORTS = reports.REPORTS | {
    "executive_sale_rows": reports.executive_sale_rows,
    "platform_quarter_performance": reports.platform_quarter_performance,
    "genre_revenue": reports.genre_revenue,
    "executive_kpis": dashboard.executive_kpis,
    "platform_revenue_share": dashboard.platform_revenue_share,
    "annual_revenue": dashboard.annual_revenue,
    "revenue_by_year_quarter": dashboard.revenue_by_year_quarter,
    "revenue_mom_by_month": measures.revenue_mom_by_month,
    "avg_sale_by_platform": dashboard.avg_sale_by_platform,
    "revenue_by_publisher": dashboard.revenue_by_publisher,
    "games_by_publisher": dashboard.games_by_publisher,
    "genre_platform_matrix": dashboard.genre_platform_matrix,
    "country_revenue_units": dashboard.country_revenue_units,
    "revenue_by_category": dashboard.revenue_by_category,
    "top_titles": dashboard.top_titles,
}


def _as_text(df: DataFrame) -> Column:
    """All columns as an array of text; doubles with six places."""
    text = lambda f: F.col(f.name).cast("decimal(38,6)" if isinstance(f.dataType, T.DoubleType) else f.dataType).cast("string")
    return F.array(*[text(f) for f in df.schema.fields])


def clean_fact_reports(db: StarTables, wh: Warehouse) -> DataFrame:
    """Reload the fact, run every report and dashboard dataset on it, store each result, and return all rows as text."""
    reload_sales_fact(db, wh)
    clean = db.with_tables(sales=wh.read("sales"))
    parts = []
    with shuffle_partitions_for(wh.spark, clean.sales.count(), SALES_PER_TASK):
        for name, build in FACT_REPORTS.items():
            path = f"{wh.root}/_reports/{name}"
            build(clean).write.parquet(path)
            stored = wh.spark.read.parquet(path)
            parts.append(stored.select(F.lit(name).alias("report"), _as_text(stored).alias("cells")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- runners

def run_monthly_sales_fact(spark: SparkSession, base: str) -> DataFrame:
    return monthly_sales_fact(load_star(spark, base), Warehouse.empty(spark, work_folder(spark, "monthly_sales")))


def run_dashboard_calendar(spark: SparkSession, base: str) -> DataFrame:
    return dashboard_calendar(load_star(spark, base))


def run_publisher_net_revenue(spark: SparkSession, base: str) -> DataFrame:
    return publisher_net_revenue(load_star(spark, base))


def run_release_cohort_revenue(spark: SparkSession, base: str) -> DataFrame:
    return release_cohort_revenue(load_star(spark, base))


def run_revenue_concentration(spark: SparkSession, base: str) -> DataFrame:
    return revenue_concentration(load_star(spark, base))


def run_developer_growth(spark: SparkSession, base: str) -> DataFrame:
    """Growth of every developer in 2025."""
    return developer_growth(load_star(spark, base))


def run_measures_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    return measures_by_dimension(load_star(spark, base), work_folder(spark, "sales_cells"))


def run_clean_fact_reports(spark: SparkSession, base: str) -> DataFrame:
    return clean_fact_reports(load_star(spark, base), Warehouse.empty(spark, work_folder(spark, "clean_fact")))
