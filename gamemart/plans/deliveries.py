"""Loads the sales feed delivery by delivery: each run adds what is new to the stored fact and to a ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gamemart.operators.sales import SALE_COLUMNS, earliest_copies, month_start
from gamemart.operators.skew import hot_keys
from gamemart.plans.integrity import require_clean_audit, require_dimensions
from gamemart.plans.loads import sale_rejection
from gamemart.session import work_folder
from gamemart.sources.seen_sales import unseen_sales
from gamemart.sources.tables import StarTables, load_star
from gamemart.sources.warehouse import Warehouse

LEDGER = T.StructType([
    T.StructField("delivery_date", T.DateType()), *[T.StructField(c, T.LongType()) for c in ("delivered_rows", "repeated_rows", "accepted_sales", "rejected_sales", "accepted_units")],
    T.StructField("accepted_revenue", T.DecimalType(24, 2)),
])


def load_deliveries(db: StarTables, wh: Warehouse, until: dt.date | None = None) -> DataFrame:
    """Load all deliveries of `db.sales` that the ledger lacks, up to the date `until`; returns `ledger`.

    A delivery is what arrived on one date, and deliveries load in that order, so the first copy of a sale decides and
    later ones are repeats. Rows of earlier deliveries aren't read again: only the ids of the sales they held.
    Fact, quarantine, ids and ledger change in one commit, so a stopped run leaves nothing behind and the
    next one starts from the same delivery. Fails before any write when games, platforms or countries is empty, or
    when the warehouse's last audit found violations.
    """
    require_clean_audit(wh)
    require_dimensions(db)
    loaded = wh.read("delivery_ledger", schema=LEDGER).agg(F.max("delivery_date")).first()[0]
    rows = db.sales
    if loaded is not None:
        rows = rows.where(F.col("loaded_at") >= F.lit(dt.datetime.combine(loaded + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
    if until is not None:
        rows = rows.where(F.col("loaded_at") < F.lit(dt.datetime.combine(until + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
    if rows.isEmpty():
        return ledger(wh)

    hot = hot_keys(rows.select("game_id"), "game_id")
    staged = f"{wh.root}/_staging/v={wh.version(refresh=True) + 1:08d}/judged"
    sale_rejection(db.games, db.platforms, db.countries, unseen_sales(wh, earliest_copies(rows)), hot).write.mode("overwrite").parquet(staged)
    judged = wh.spark.read.parquet(staged)
    accepted, rejected = judged.where("reason is null"), judged.where("reason is not null")

    good, day = F.col("reason").isNull(), F.to_date("loaded_at").alias("delivery_date")
    delivered = rows.groupBy(day).agg(F.count(F.lit(1)).alias("delivered_rows"))
    new = judged.groupBy(day).agg(
        F.count_if(good).alias("accepted_sales"), F.count_if(~good).alias("rejected_sales"),
        F.sum(F.when(good, F.col("units_sold").cast("bigint"))).alias("accepted_units"), F.sum(F.when(good, F.col("revenue_usd"))).cast("decimal(24,2)").alias("accepted_revenue"))
    entries = delivered.join(new, "delivery_date", "left").na.fill(0, ["accepted_sales", "rejected_sales", "accepted_units"]).select(
        "delivery_date", "delivered_rows", (F.col("delivered_rows") - F.col("accepted_sales") - F.col("rejected_sales")).alias("repeated_rows"),
        "accepted_sales", "rejected_sales", "accepted_units", F.coalesce("accepted_revenue", F.lit(0).cast("decimal(24,2)")).alias("accepted_revenue"))
    fact = accepted.select("sale_id", *SALE_COLUMNS, month_start("sale_date").alias("sale_month")).hint("rebalance", "sale_month")
    wh.commit(
        {"sales": ("append", fact), "sales_quarantine": ("append", rejected.select("sale_id", "reason")),
         "seen_sales": ("append", judged.select("sale_id", "bucket").hint("rebalance", "bucket")), "delivery_ledger": ("append", entries.coalesce(1))},
        {"load": "deliveries"}, partition_by={"sales": ["sale_month"], "seen_sales": ["bucket"]},
    )
    return ledger(wh)


def ledger(wh: Warehouse) -> DataFrame:
    """One row per delivery with its rows and accepted sales, and the accepted revenue up to and with it.

    The running total sorts one row per delivery date.
    """
    return wh.read("delivery_ledger", schema=LEDGER).withColumn("total_revenue", F.sum("accepted_revenue").over(Window.orderBy("delivery_date")).cast("decimal(24,2)"))


def run_sales_incremental_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the feed's deliveries in two runs, the first one up to the middle of its time span."""
    db = load_star(spark, base)
    wh = Warehouse.empty(spark, work_folder(spark, "deliveries"))
    first, last = db.sales.agg(F.to_date(F.min("loaded_at")), F.to_date(F.max("loaded_at"))).first()
    if first is not None:
        load_deliveries(db, wh, first + (last - first) / 2)
    return load_deliveries(db, wh)
