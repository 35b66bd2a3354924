"""Refreshes the whole warehouse in one run and switches readers to the new version at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart import schemas
from gamemart.plans.integrity import FIRST_COLUMN, FOREIGN_KEYS, require_no_violations
from gamemart.plans.loads import ingest_catalogue, reload_sales_fact
from gamemart.session import work_folder
from gamemart.sources.tables import read_table
from gamemart.sources.warehouse import Warehouse

KEYS = {**{t: [FIRST_COLUMN[t]] for t in schemas.STAR_ORDER if t in FIRST_COLUMN}, "game_genres": ["game_id", "genre_id"], "sales": ["sale_id"]}


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(problem, key) of primary keys that repeat and of foreign keys without a parent row.

    Child keys are reduced to distinct values before they meet their parents, so a game with a large
    share of all sales is one row there.
    """
    repeated = [
        df.groupBy(*KEYS[name]).count().where("count > 1").select(F.lit(f"{name} repeats").alias("problem"), F.concat_ws(",", *KEYS[name]).alias("key"))
        for name, df in tables.items()
    ]
    for child, column, parent in FOREIGN_KEYS:
        child = "sales" if child == "game_sales" else child
        ids = tables[parent].select(F.col(FIRST_COLUMN[parent]).alias(column))
        orphans = tables[child].select(column).where(F.col(column).isNotNull()).distinct().join(ids, column, "left_anti")
        repeated.append(orphans.select(F.lit(f"{child}.{column} has no parent").alias("problem"), F.col(column).cast("string").alias("key")))
    found = repeated[0]
    for part in repeated[1:]:
        found = found.unionByName(part)
    return found


def refresh_warehouse(wh: Warehouse, app_details_raw: DataFrame, review_summaries_raw: DataFrame, feed: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Load new games, reload the sales fact against them, check all keys, then switch all eight tables.

    The work happens in a branch of the warehouse. Readers keep the earlier version until the switch, also when
    the run stops or a check fails; a new run starts a new branch. Returns for each table its row count and the number of
    rows whose primary key the earlier version lacks (for sales, all rows).
    """
    before, start = wh.star(), wh.version(refresh=True)
    branch = wh.branch(work_folder(wh.spark, "warehouse_branch"))
    links = branch.read("game_genres").distinct()
    if links.count() < branch.read("game_genres").count():
        branch.commit({"game_genres": ("replace", links)}, {"load": "distinct_links"})
    ingest_catalogue(branch, app_details_raw, review_summaries_raw, load_time)
    reload_sales_fact(branch.star().with_tables(sales=feed), branch)

    tables = {name: branch.read(name) for name in schemas.STAR_ORDER}
    require_no_violations(key_violations(tables), "warehouse refresh")
    wh.adopt(branch, [*schemas.STAR_ORDER, "sales_quarantine"], start, {"load": "warehouse_refresh", "load_time": load_time.isoformat()})
    parts = []
    for name, df in tables.items():
        added = df if name == "sales" else df.join(getattr(before, name).select(*KEYS[name]).distinct(), KEYS[name], "left_anti")
        counts = df.agg(F.count(F.lit(1)).alias("row_count")).crossJoin(added.agg(F.count(F.lit(1)).alias("rows_added")))
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_count", "rows_added"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_warehouse_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh a warehouse over the delivered tables with the landed responses and the sales feed."""
    wh = Warehouse.from_delivered(spark, base, work_folder(spark, "warehouse_refresh"))
    landed = (read_table(spark, base, name) for name in ("app_details_raw", "review_summaries_raw", "game_sales"))
    return refresh_warehouse(wh, *landed, dt.datetime.now().replace(microsecond=0))
