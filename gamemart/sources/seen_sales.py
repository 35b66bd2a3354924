"""An index of the sale ids that a warehouse has seen, so that later deliveries of a sale don't count again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamemart.sources.warehouse import Warehouse

SEEN_SCHEMA = T.StructType([T.StructField("sale_id", T.LongType()), T.StructField("bucket", T.IntegerType())])
BUCKETS = 64


def unseen_sales(wh: Warehouse, firsts: DataFrame) -> DataFrame:
    """Rows of `firsts` (one per sale_id) that the index lacks, with the `bucket` of their id.

    Ids are kept in buckets by their hash, as another copy of a sale may differ in everything else. Only ids are
    read, of the buckets that `firsts` touches. Append `sale_id` and `bucket` of new sales to the table
    `seen_sales` in the commit that stores them.
    """
    bucketed = firsts.withColumn("bucket", F.pmod(F.xxhash64("sale_id"), F.lit(BUCKETS)).cast("int"))
    if not wh.paths("seen_sales"):
        return bucketed
    buckets = [r[0] for r in bucketed.select("bucket").distinct().collect()]
    seen = wh.read("seen_sales", schema=SEEN_SCHEMA).where(F.col("bucket").isin(buckets)).select("sale_id")
    return bucketed.join(seen, "sale_id", "left_anti")
