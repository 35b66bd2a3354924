"""Exact whole-table ranks and positions without a single-partition window.

A window with no PARTITION BY sorts every row in one task. These operators instead range-partition
the rows once along the sort order and save that placement to the shared checkpoint folder. They rank
rows inside each partition and add the total weight of all earlier partitions, taken from a table with
one row per partition. One method serves every size and type of key, and no row is compared with a
list of bounds. Ties are collapsed before ranking, so a value shared by a third of all rows is one
row, not one hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _ordered(col_name: str, ascending: bool, nulls_last: bool) -> Column:
    c = F.col(col_name)
    if ascending:
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def _prefix_counts(keys: DataFrame, order: list[Column], weight: str, partitions: int) -> DataFrame:
    """Add `_before`: the total weight of all rows strictly earlier in `order`.

    `keys` must be unique on the order columns. The placement is checkpointed, because a range
    partitioning that is sampled anew would not match between the totals and the running sums.
    """
    placed = keys.repartitionByRange(partitions, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_before_here", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    totals = placed.groupBy("_part").agg(F.sum(weight).alias("_part_total"))
    # One row per partition, so this window is bounded by the partition count.
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_part_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn("_before", F.col("_offset") + F.col("_before_here"))
        .drop("_part", "_before_here", "_offset")
    )


def with_rank(
    df: DataFrame,
    value: str,
    *,
    ascending: bool = True,
    nulls_last: bool = True,
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add SQL RANK() over the whole DataFrame ordered by `value`: equal values share the smallest rank."""
    n = _partitions(df, partitions)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = _prefix_counts(counts, [_ordered(value, ascending, nulls_last)], "_n", n)
    ranks = ranked.select(F.col(value).alias("_v"), (F.col("_before") + 1).alias(rank_col))
    return df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "inner").drop("_v")


def with_running_total(df: DataFrame, order: list[str], value: str, *, total_col: str = "running_total", partitions: int | None = None) -> DataFrame:
    """Add the total of `value` over this row and all earlier ones in ascending `order`, which must be unique per row."""
    ordered = [F.col(c).asc_nulls_first() for c in order]
    placed = _prefix_counts(df, ordered, value, _partitions(df, partitions))
    return placed.withColumn(total_col, F.col("_before") + F.coalesce(F.col(value), F.lit(0))).drop("_before")


def with_position(
    df: DataFrame,
    order: list[str],
    *,
    start: int | Column = 1,
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a dense 1..n position (plus `start` - 1) following `order` ascending, NULLs first.

    The order columns must be unique per row.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    ordered = [F.col(c).asc_nulls_first() for c in order]
    # The id counts the rows of each sorted partition from 0 in its lower 33 bits, above them stands the partition.
    # So a row needs no second shuffle, only the number of rows in earlier partitions.
    placed = df.repartitionByRange(_partitions(df, partitions), *ordered).sortWithinPartitions(*ordered).withColumn(
        "_id", F.monotonically_increasing_id()).checkpoint(eager=True).withColumn("_part", F.shiftright("_id", 33))
    totals = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.col("_id").bitwiseAND(F.lit(2 ** 33 - 1)) + start_col
    return placed.join(F.broadcast(offsets), "_part").withColumn(position_col, position.cast("bigint")).drop("_id", "_part", "_offset")
