"""Compares two versions of the star tables and lists each row that was added, removed or changed.

Rows are first summed up in digests over ranges of their key. Only ranges whose digests differ are then read
row by row, as plain conditions on the key, which skip most of a table that is stored in the order of its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.plans.companies import merge_companies
from gamemart.plans.loads import ingest_catalogue
from gamemart.session import work_folder
from gamemart.sources.tables import StarTables, read_table
from gamemart.sources.warehouse import Warehouse

COMPARED = ("publishers", "developers", "genres", "games", "game_genres")
RANGES = 4096  # at most, for each table; bounds what the driver sees of it
MOST_SPANS = 64  # in one condition, as Spark can't plan one with thousands of parts
Span = tuple[int, int]


def range_digests(df: DataFrame, first: int, width: int) -> DataFrame:
    """(part, digest) for each range of `width` values of the first column, counted from `first`; NULL keys have a NULL part."""
    part = F.floor((F.col(df.columns[0]) - F.lit(first)) / F.lit(width)).cast("bigint")
    row = F.xxhash64(*df.columns)
    return df.groupBy(part.alias("part")).agg(F.struct(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).alias("digest"))


def differing_spans(old: DataFrame, new: DataFrame) -> list[Span]:
    """Spans of the first column (first and last value) in which the tables differ."""
    key = old.columns[0]
    low, high = old.select(key).unionByName(new.select(key)).agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    width = (high - low) // RANGES + 1
    before, after = range_digests(old, low, width), range_digests(new, low, width).withColumnRenamed("digest", "other")
    parts = sorted(r["part"] for r in before.join(after, "part", "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select("part").collect() if r["part"] is not None)
    spans: list[Span] = []
    for part in parts:
        start, end = low + part * width, low + (part + 1) * width - 1
        spans = [*spans[:-1], (spans[-1][0], end)] if spans and spans[-1][1] == start - 1 else [*spans, (start, end)]
    return spans


def _joined_spans(spans: list[Span], most: int = MOST_SPANS) -> list[Span]:
    """At most `most` spans that cover all of `spans`, closing the narrowest gaps between them."""
    gaps = sorted(range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0])[:most - 1]
    edges = [0, *sorted(gaps), len(spans)]
    return [(spans[a][0], spans[b - 1][1]) for a, b in zip(edges, edges[1:]) if a < b]


def _within(key: str, spans: list[Span]) -> Column:
    """Whether a row may lie in one of `spans`. Equal rows read beside them drop out in the comparison."""
    found = F.lit(False)
    for start, end in _joined_spans(spans):
        found = found | F.col(key).between(start, end)
    return found


def compare_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """row_key, change (`added`, `removed` or `changed`) and changed_columns of each row that differs.

    `keys` identify a row; equal rows count once. NULL equals NULL, and text compares exactly.
    """
    new = new.select(*old.columns)
    spans = differing_spans(old.distinct(), new.distinct())
    before, after = (df.where(_within(keys[0], spans)).distinct().select(*keys, F.struct(*df.columns).alias(name)) for df, name in ((old, "_old"), (new, "_new")))
    differs = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in old.columns if c not in keys]
    columns = F.filter(F.array(*differs), lambda c: c.isNotNull()) if differs else F.array().cast("array<string>")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size("_columns") > 0, "changed")
    joined = before.join(after, keys, "full").withColumn("_columns", columns).withColumn("change", change).where("change is not null")
    return joined.select(F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("row_key"), "change",
                         F.when(F.col("change") == "changed", F.col("_columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def compare_versions(old: StarTables | dict[str, DataFrame], new: StarTables | dict[str, DataFrame]) -> DataFrame:
    """Differences of the catalogue tables of two versions: stars, or snapshots as `restore_snapshot` returns them."""
    old, new = (v if isinstance(v, dict) else v.as_dict() for v in (old, new))
    found = None
    for table in COMPARED:
        keys = ["game_id", "genre_id"] if table == "game_genres" else [old[table].columns[0]]
        part = compare_rows(old[table], new[table], keys).select(F.lit(table).alias("table_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def run_snapshot_compare(spark: SparkSession, base: str) -> DataFrame:
    """What loading the landed responses and then merging alike companies changes in the catalogue."""
    wh = Warehouse.from_delivered(spark, base, work_folder(spark, "snapshot_compare"))
    before = wh.star()
    ingest_catalogue(wh, read_table(spark, base, "app_details_raw"), read_table(spark, base, "review_summaries_raw"), dt.datetime(2026, 1, 31))
    merge_companies(wh)
    return compare_versions(before, wh.star())
