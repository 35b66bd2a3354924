"""Publishing jobs: reporting views, stored report results, portable exports and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.operators.sales import SALE_COLUMNS, distinct_sales
from gamemart.plans import reports
from gamemart.session import work_folder
from gamemart.sources import snapshot
from gamemart.sources.tables import StarTables, load_star, read_table


SALES_ONCE = """
select sale_id, min_by(game_id, k) as game_id, min_by(platform_id, k) as platform_id, min_by(country_id, k) as country_id,
       min_by(sale_date, k) as sale_date, min_by(units_sold, k) as units_sold, min_by(revenue_usd, k) as revenue_usd
from (select *, timestampdiff(microsecond, timestamp_ntz'1970-01-01 00:00:00', loaded_at) * 4 + if(revenue_usd is null, 0, 2) as k from star_game_sales)
group by sale_id
"""
VIEWS_SQL = {
    "vw_executive_summary": """
select trunc(s.sale_date, 'month') as month, p.name as platform, c.name as country, g.title as game_title, u.name as publisher,
       g.is_indie, g.positive_review_pct, s.units_sold, s.revenue_usd
from star_sales_once s join star_platforms p using (platform_id) join star_countries c using (country_id)
join star_games g using (game_id) join star_publishers u using (publisher_id)
""",
    "vw_platform_performance": """
select p.name as platform, trunc(s.sale_date, 'quarter') as quarter, sum(s.units_sold) as units_sold,
       cast(sum(s.revenue_usd) as decimal(24,2)) as revenue, count(distinct s.game_id) as distinct_games_sold
from star_sales_once s join star_platforms p using (platform_id) group by all
""",
    "vw_genre_revenue": """
select n.name as genre, cast(sum(s.r) as decimal(24,2)) as revenue_usd, sum(s.u) as units_sold
from (select game_id, sum(revenue_usd) as r, sum(units_sold) as u from star_sales_once group by game_id) s
join (select distinct game_id, genre_id from star_game_genres) l using (game_id) join star_genres n using (genre_id)
where s.game_id in (select game_id from star_games) group by n.name
""",
}


def publish_views(spark: SparkSession, base: str) -> DataFrame:
    """Register the three reporting views by name in the session catalog; returns their row counts.

    The views are stored as SQL text over the table folders under `base`. Spark lists the files anew
    for every query on them, so rows added to a table show up without publishing again.
    """
    for table in ("game_sales", "games", "platforms", "countries", "publishers", "genres", "game_genres"):
        spark.sql(f"create or replace temporary view star_{table} as select * from parquet.`{base.rstrip('/')}/{table}.parquet`")
    for name, query in {"star_sales_once": SALES_ONCE, **VIEWS_SQL}.items():
        spark.sql(f"create or replace temporary view {name} as {query}")
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
              for name in VIEWS_SQL]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def clean_fact(db: StarTables, path: str) -> StarTables:
    """De-duplicate the sales feed once and write it, so several reports share one shuffle of the fact."""
    spark = db.sales.sparkSession
    distinct_sales(db.sales, *SALE_COLUMNS).write.mode("overwrite").parquet(path)
    return db.with_tables(sales=spark.read.parquet(path))


def run_reports(db: StarTables, out: str) -> DataFrame:
    """Run the ten business reports over a once-de-duplicated fact and store each result under `out`."""
    spark = db.sales.sparkSession
    clean = clean_fact(db, f"{out}/_fact")
    rows = []
    for name, build in reports.REPORTS.items():
        build(clean).write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, spark.read.parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(rows, "report string, row_count bigint")


# ---------------------------------------------------------------- runners

def run_bi_views_publish(spark: SparkSession, base: str) -> DataFrame:
    return publish_views(spark, base)


def run_business_reports_run(spark: SparkSession, base: str) -> DataFrame:
    return run_reports(load_star(spark, base), work_folder(spark, "reports"))


def run_portable_types_export(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.to_portable_types(read_table(spark, base, "games"))


def run_snapshot_export(spark: SparkSession, base: str) -> DataFrame:
    db = load_star(spark, base)
    return snapshot.export_snapshot(snapshot.star_as_snapshot_tables(db), work_folder(spark, "snapshot"))


def run_snapshot_restore(spark: SparkSession, base: str) -> DataFrame:
    """Export the delivered tables to a new snapshot, then restore it and count each table."""
    db = load_star(spark, base)
    path = work_folder(spark, "snapshot")
    snapshot.export_snapshot(snapshot.star_as_snapshot_tables(db), path)
    return snapshot.restored_counts(snapshot.restore_snapshot(spark, path))
