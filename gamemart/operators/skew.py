"""Joins at fact grain that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a game with a third of all sales
makes one task do a third of the work. `hot_keys` finds the keys above a share of the rows with
one map-side-combined aggregate; at most 1/share keys can qualify, so the list is small by
construction. `split_hot_join` then gives the fact rows of those keys a salt spread over
`buckets` values and repeats only the matching dimension rows once per salt, so each fact row
still meets each of its dimension rows exactly once while the hot key's rows spread over
`buckets` tasks. Other keys join as usual (salt 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float = 0.02) -> list:
    """Keys of `df` holding more than `share` of its rows (at most 1/share of them)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col(key).isNotNull())
    total = df.count()
    if total == 0:
        return []
    return [r[0] for r in counts.where(F.col("_n") > F.lit(share * total)).select(key).collect()]


def split_hot_join(fact: DataFrame, dim: DataFrame, key: str, how: str, hot: list, buckets: int = 32,
                   salt_source: str | None = None) -> DataFrame:
    """`fact.join(dim, key, how)` with the rows of `hot` keys spread over `buckets` tasks.

    `salt_source` names a fact column that varies within a key (such as the sale id) and makes
    the salt deterministic; without it the salt is drawn per row from a hash of all columns.
    """
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    spread = F.xxhash64(F.col(salt_source)) if salt_source else F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot, F.pmod(spread, F.lit(buckets).cast("bigint"))).otherwise(F.lit(0).cast("bigint")))
    zero = F.lit(0).cast("bigint")
    copies = F.when(is_hot, F.sequence(zero, F.lit(buckets - 1).cast("bigint"))).otherwise(F.array(zero))
    salted_dim = dim.withColumn("_salt", F.explode(copies))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
