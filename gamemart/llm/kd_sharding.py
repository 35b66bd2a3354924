"""Cut a table into shards of near-equal bytes with a k-d tree over its metadata.

Each tree node is split at the byte-weighted median of its widest metadata dimension. Medians are
found by Spark: three rounds of histograms, each narrowing the cut to one bucket, for all nodes of
a level at once. Only one row per node (never more than the number of shards) reaches the driver,
and rows find their side of a cut through a broadcast join with that list.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gamemart.llm.tables import read_corpus_table, stage

VALUE_BITS = TIE_BITS = 20  # a key is the scaled value, then a hash of the row that orders equal values
ROUNDS, BUCKETS = 3, 1 << 14  # 3 rounds of 2**14 buckets cover keys of 40 bits


def _shared_bytes(df: DataFrame, names: list[str]) -> dict[str, int]:
    """How many leading bytes all strings of a column share: those that its minimum and maximum share."""
    if not names:
        return {}
    ends = df.agg(*[f(F.encode(F.col(n), "UTF-8")).alias(f"{e}{i}") for i, n in enumerate(names) for e, f in (("lo", F.min), ("hi", F.max))]).first()
    return {n: len(os.path.commonprefix([bytes(ends[f"lo{i}"] or b""), bytes(ends[f"hi{i}"] or b"")])) for i, n in enumerate(names)}


def _number(df: DataFrame, name: str, shared: int = 0) -> Column:
    """The column as a number in sort order: six bytes of a string after the `shared` first ones, 0 for NULL."""
    if isinstance(df.schema[name].dataType, T.StringType):
        head = F.rpad(F.hex(F.substring(F.encode(F.col(name), "UTF-8"), shared + 1, 6)), 12, "0")
        return F.coalesce(F.conv(head, 16, 10).cast("double"), F.lit(0.0))
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _keyed(df: DataFrame, dimensions: list[str], row_id: list[str]) -> DataFrame:
    """Add one whole-number key `k<i>` per dimension, scaled over the table's range."""
    shared = _shared_bytes(df, [d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)])
    numbered = df.select("*", *[_number(df, d, shared.get(d, 0)).alias(f"k{i}") for i, d in enumerate(dimensions)])
    ends = numbered.agg(*[f(f"k{i}").alias(f"{n}{i}") for i in range(len(dimensions)) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    tie = F.pmod(F.xxhash64(*row_id), F.lit(1 << TIE_BITS))
    for i in range(len(dimensions)):
        lo, hi = ends[f"lo{i}"] or 0.0, ends[f"hi{i}"] or 0.0
        scaled = F.floor((F.col(f"k{i}") - lo) / max(hi - lo, 1e-300) * ((1 << VALUE_BITS) - 1)) if hi > lo else F.lit(0)
        numbered = numbered.withColumn(f"k{i}", (scaled.cast("bigint") * (1 << TIE_BITS) + tie).cast("bigint"))
    return numbered


def _listed(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    """A small table of numbers that the driver holds: at most one row per shard."""
    values = ", ".join(str(r) for r in rows)
    return F.broadcast(spark.sql(f"select * from values {values} as cuts({', '.join(columns)})"))


def _axis_key(n: int) -> Column:
    """The key of the dimension that the node's row names."""
    return F.element_at(F.array(*[F.col(f"k{i}") for i in range(n)]), F.col("axis") + 1)


def _cuts(rows: DataFrame, n: int) -> list[tuple[int, int, int]]:
    """(node, axis, cut) for every node with more than one shard; keys below the cut go left."""
    spark = rows.sparkSession
    width = lambda i: F.shiftright(F.max(f"k{i}"), TIE_BITS) - F.shiftright(F.min(f"k{i}"), TIE_BITS)
    nodes = [
        # the widest dimension; the first one of equals
        (r["node"], max(range(n), key=lambda i: (r[f"w{i}"], -i)), r["bytes"] * (r["shards"] // 2) // r["shards"], 0, 0, (1 << (VALUE_BITS + TIE_BITS)) - 1)
        for r in rows.where("shards > 1").groupBy("node", "shards").agg(F.sum("size").alias("bytes"), *[width(i).alias(f"w{i}") for i in range(n)]).collect()
    ]
    step = 1 << (VALUE_BITS + TIE_BITS)
    by_bucket = Window.partitionBy("node").orderBy("bucket")
    for _ in range(ROUNDS):
        if not nodes:
            return []
        step = max(1, step // BUCKETS)
        bounds = _listed(spark, nodes, "node", "axis", "goal", "below", "lo", "hi")
        inside = rows.join(bounds, "node").withColumn("key", _axis_key(n)).where("key between lo and hi")
        sums = (
            inside.groupBy("node", "axis", "goal", "below", "lo", F.floor((F.col("key") - F.col("lo")) / step).alias("bucket"))
            .agg(F.sum("size").alias("bytes")).withColumn("upto", F.col("below") + F.sum("bytes").over(by_bucket))
        )
        reached = sums.where("upto >= goal").groupBy("node").agg(F.min_by(F.struct("axis", "goal", "lo", "bucket", "bytes", "upto"), "bucket").alias("x"))
        found = [(r["node"], r["x"]) for r in reached.collect()]
        nodes = [(node, x["axis"], x["goal"], x["upto"] - x["bytes"], x["lo"] + x["bucket"] * step, x["lo"] + (x["bucket"] + 1) * step - 1) for node, x in found]
    # the last bucket is a single key: put it on the side that leaves the halves closer to their goal
    last = {node: x["upto"] for node, x in found}
    return [(node, axis, lo + (last[node] - goal < goal - below)) for node, axis, goal, below, lo, _ in nodes]


def kd_shards(rows: DataFrame, dimensions: list[str], size: str, row_id: list[str], target_bytes: int | None = None,
              shards: int | None = None, purpose: str = "kd_shards") -> DataFrame:
    """Add `shard` (from 0) and `slot` (gapless from 0 in each shard) to `rows`.

    The number of shards is `shards`, or as many as `target_bytes` needs. `row_id` names columns
    that tell rows apart: they order equal metadata, so that one value held by a third of all rows
    is still cut in the middle, and they order the slots. NULL metadata sorts first, NULL ids are
    ids like any other, and identical rows share a shard. With fewer rows than shards some shards
    stay empty; an empty table gives an empty result. Pass narrow rows and join texts later.
    """
    rows = stage(_keyed(rows.withColumn("size", F.col(size).cast("bigint")), dimensions, row_id), purpose)
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    n = len(dimensions)
    placed = rows.withColumn("node", F.lit(0)).withColumn("shards", F.lit(shards))
    for _ in range(math.ceil(math.log2(shards))):
        found = _cuts(placed, n)
        if not found:
            break
        cuts = _listed(placed.sparkSession, found, "node", "axis", "cut")
        half = F.floor(F.col("shards") / 2).cast("int")
        right = _axis_key(n) >= F.col("cut")
        placed = stage(placed.join(cuts, "node", "left").select(
            *rows.columns,
            F.when(right, F.col("node") + half).otherwise(F.col("node")).alias("node"),
            F.when(F.col("cut").isNull(), F.col("shards")).when(right, F.col("shards") - half).otherwise(half).alias("shards"),
        ), purpose)
    slot = F.row_number().over(Window.partitionBy("node").orderBy(*row_id)) - 1
    return placed.withColumn("slot", slot.cast("bigint")).withColumnRenamed("node", "shard").drop("shards", *[f"k{i}" for i in range(n)])


def run_kd_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, split by source, language and id.

    A document weighs the UTF-8 bytes of its text plus 16 for its row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    sharded = kd_shards(rows, ["source", "lang", "doc_id"], "size", ["doc_id", "text_crc32", "size"], shards=40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
