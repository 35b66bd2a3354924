"""The sales feed as a stream: exactly-once de-duplication and running platform-month totals.

Both jobs read the landing folder with Structured Streaming and apply each micro-batch with
`foreachBatch` as one warehouse commit tagged with the batch's epoch. A restarted query replays
the epochs its checkpoint has not marked done; an epoch already committed is skipped, so
every batch takes effect exactly once. The ids of seen sales are kept in buckets by their hash, as a
later copy may name another month. A batch reads no column but the ids, of the buckets that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamemart import schemas
from gamemart.operators.sales import SALE_COLUMNS
from gamemart.session import work_folder
from gamemart.sources.seen_sales import SEEN_SCHEMA, unseen_sales
from gamemart.sources.warehouse import Warehouse

CLEAN_SCHEMA = T.StructType([*schemas.GAME_SALES.fields, T.StructField("sale_month", schemas.DATE)])
# Each batch costs several jobs and a look at all seen sales, so many small files are read together.
BATCH_BYTES = 2 ** 30
TOTALS_SCHEMA = ("platform_id bigint, month date, total_units bigint, total_revenue decimal(24,2), late_sales bigint")


def run_stream(spark: SparkSession, source: str, checkpoint: str, handler, max_files: int | None = 1,
               schema=schemas.GAME_SALES) -> None:
    """Drain the landing folder (or glob) through `handler(batch, epoch)` and stop.

    A batch has `max_files` files, or with None as many as make up `BATCH_BYTES`. Its column `_arrival` orders
    the rows by file and place in it, as Spark reads the files of a batch in any order.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    query = (
        spark.readStream.schema(schema).option(*limit).parquet(source)
        .select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_arrival"))
        .writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _done(wh: Warehouse, epoch: int) -> bool:
    return str(epoch) in wh.info("epoch")


def first_copies(batch: DataFrame) -> DataFrame:
    """Per sale_id in the batch: its copy with the smallest loaded_at, then first in arrival order."""
    cols = [c for c in batch.columns if c not in ("sale_id", "_arrival")]
    return (
        batch.groupBy("sale_id")
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct("loaded_at", "_arrival")).alias("_c"))
        .select("sale_id", *[F.col(f"_c.{c}").alias(c) for c in cols])
        .withColumn("sale_month", F.trunc("sale_date", "month"))
    )


def _schema_of(table: str) -> T.StructType:
    return CLEAN_SCHEMA if table == "clean_sales" else SEEN_SCHEMA


# ---------------------------------------------------------------- de-duplication

def _compact_now(wh: Warehouse, table: str, every: int) -> None:
    """Rewrite an append-only stream table as one version once it spans `every` versions."""
    if every and len(wh.paths(table)) >= every:
        wh.compact(table, schema=_schema_of(table), partition_by=["bucket" if table == "seen_sales" else "sale_month"])


def dedup_batch(wh: Warehouse, batch: DataFrame, epoch: int, compact_every: int = 100) -> None:
    """Append the batch's first copies of sales not yet in the clean table."""
    if _done(wh, epoch):
        return
    stage = f"{wh.root}/_staging/v={wh.version(refresh=True) + 1:08d}/new"
    unseen_sales(wh, first_copies(batch)).write.mode("overwrite").parquet(stage)
    new = wh.spark.read.parquet(stage)
    wh.commit({"clean_sales": ("append", new.drop("bucket")), "seen_sales": ("append", new.select("sale_id", "bucket"))}, {"epoch": str(epoch)},
              partition_by={"clean_sales": ["sale_month"], "seen_sales": ["bucket"]})
    _compact_now(wh, "clean_sales", compact_every)
    _compact_now(wh, "seen_sales", compact_every)


def stream_dedup(spark: SparkSession, source: str, root: str, max_files: int | None = 1, compact_every: int = 100) -> DataFrame:
    """Run the de-duplicating stream from `source` into the warehouse at `root`; returns the clean table.

    The clean table is compacted into one version whenever it spans `compact_every` versions.
    """
    wh = Warehouse(spark, root) if _exists(spark, root) else Warehouse.empty(spark, root)
    run_stream(spark, source, f"{root}/_checkpoint/dedup", lambda df, e: dedup_batch(wh, df, e, compact_every),
               max_files)
    return wh.read("clean_sales", schema=CLEAN_SCHEMA).select("sale_id", *SALE_COLUMNS, "loaded_at")


# ---------------------------------------------------------------- platform-month totals

def late_cutoff(sale_date: F.Column, lateness_days: int) -> F.Column:
    """First day of the month after the sale month, plus the lateness allowance."""
    return F.date_add(F.add_months(F.trunc(sale_date, "month"), 1), lateness_days)


def totals_batch(wh: Warehouse, batch: DataFrame, epoch: int, lateness_days: int = 45,
                 compact_every: int = 100) -> None:
    """Add the batch's new sales to the platform-month totals; late sales only count as late."""
    if _done(wh, epoch):
        return
    stage = f"{wh.root}/_staging/v={wh.version(refresh=True) + 1:08d}/new"
    unseen_sales(wh, first_copies(batch)).write.mode("overwrite").parquet(stage)
    new = wh.spark.read.parquet(stage)
    late = F.col("loaded_at") >= late_cutoff(F.col("sale_date"), lateness_days).cast("timestamp_ntz")
    timely = ~late
    delta = new.groupBy("platform_id", F.col("sale_month").alias("month")).agg(
        F.sum(F.when(timely, F.col("units_sold").cast("bigint"))).alias("u"),
        F.sum(F.when(timely, F.col("revenue_usd"))).alias("r"),
        F.count(F.when(timely, F.lit(1))).alias("n"),
        F.count(F.when(late, F.lit(1))).alias("late"),
    )
    current = wh.read("platform_month_totals", schema=_totals_schema())
    merged = (
        current.select("platform_id", "month", F.col("total_units").alias("u"), F.col("total_revenue").alias("r"),
                       F.col("_timely").alias("n"), F.col("late_sales").alias("late"))
        .unionByName(delta)
        .groupBy("platform_id", "month")
        .agg(F.sum("u").alias("u"), F.sum("r").alias("r"), F.sum("n").alias("n"), F.sum("late").alias("late"))
    )
    totals = merged.select(
        "platform_id", "month",
        F.when(F.col("n") > 0, F.coalesce(F.col("u"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("total_units"),
        F.col("r").cast("decimal(24,2)").alias("total_revenue"),
        F.col("late").cast("bigint").alias("late_sales"),
        F.col("n").cast("bigint").alias("_timely"),
    )
    wh.commit(
        {"seen_sales": ("append", new.select("sale_id", "bucket")),
         "platform_month_totals": ("replace", totals)},
        {"epoch": str(epoch)},
        partition_by={"seen_sales": ["bucket"]},
    )
    _compact_now(wh, "seen_sales", compact_every)


def _totals_schema():
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(TOTALS_SCHEMA + ", _timely bigint")


def stream_monthly_platform(spark: SparkSession, source: str, root: str, lateness_days: int = 45,
                            max_files: int | None = 1, compact_every: int = 100) -> DataFrame:
    """Run the totals stream from `source`; returns per platform and sale month the timely units
    and revenue and the number of late sales."""
    wh = Warehouse(spark, root) if _exists(spark, root) else Warehouse.empty(spark, root)
    run_stream(spark, source, f"{root}/_checkpoint/totals",
               lambda df, e: totals_batch(wh, df, e, lateness_days, compact_every), max_files)
    return wh.read("platform_month_totals", schema=_totals_schema()).drop("_timely")


def _exists(spark: SparkSession, root: str) -> bool:
    return bool(Warehouse(spark, root).log(refresh=True))


# ---------------------------------------------------------------- runners

def delivered_feed(base: str) -> str:
    """A glob naming exactly the delivered feed file, usable as a streaming source."""
    return f"{base.rstrip('/')}/{{game_sales.parquet}}"


def run_sales_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    return stream_dedup(spark, delivered_feed(base), work_folder(spark, "sales_stream_dedup"), max_files=None)


def run_sales_stream_monthly_platform(spark: SparkSession, base: str) -> DataFrame:
    return stream_monthly_platform(spark, delivered_feed(base), work_folder(spark, "sales_stream_totals"), max_files=None)
