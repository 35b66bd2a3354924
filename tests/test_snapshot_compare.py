"""Comparison of two versions of the tables: every planted change is listed, and equal ranges aren't read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gamemart.plans import snapshot_compare as compare
from gamemart.sources.tables import load_star
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def star(spark):
    return load_star(spark, sf_dir("odd"))


def test_planted_changes_are_listed_and_swap(spark, star):
    games = star.games.where("game_id != 7").withColumn("title", F.when(F.col("game_id") == 9, F.concat("title", F.lit(" "))).otherwise(F.col("title")))
    games = games.withColumn("is_indie", F.when(F.col("game_id") == 9, ~F.coalesce("is_indie", F.lit(False))).otherwise(F.col("is_indie")))
    games = games.unionByName(star.games.where("game_id = 7").withColumn("game_id", F.lit(99_999).cast("bigint")))
    links = star.game_genres.where("game_id != 9")
    gone = {("game_genres", f"9,{r['genre_id']}", "removed", ()) for r in star.game_genres.where("game_id = 9").collect()}
    new = star.with_tables(games=games, game_genres=links.unionByName(links))
    found = lambda df: {(r["table_name"], r["row_key"], r["change"], tuple(r["changed_columns"])) for r in df.collect()}
    want = {("games", "7", "removed", ()), ("games", "99999", "added", ()), ("games", "9", "changed", ("title", "is_indie"))} | gone
    assert gone and found(compare.compare_versions(star, new)) == want
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(compare.compare_versions(new, star)) == {(t, k, swap[c], cols) for t, k, c, cols in want}
    assert compare.compare_versions(star, star).count() == 0


def test_only_differing_ranges_are_read(spark):
    rows = spark.range(100_000).select("id", (F.col("id") % 7).alias("value"))
    changed = rows.withColumn("value", F.when(F.col("id").isin(500, 70_000), -1).otherwise(F.col("value")))
    spans = compare.differing_spans(rows, changed)
    assert len(spans) == 2 and all(end - start < 30 for start, end in spans)
    assert all(any(start <= i <= end for start, end in spans) for i in (500, 70_000))
    assert compare.differing_spans(rows, rows) == [] == compare.differing_spans(rows.limit(0), rows.limit(0))


def test_changes_scattered_over_thousands_of_ranges(spark):
    rows = spark.range(100_000).select("id", (F.col("id") % 7).alias("value"))
    changed = rows.withColumn("value", F.when(F.col("id") % 50 == 0, -1).otherwise(F.col("value")))
    assert len(compare.differing_spans(rows, changed)) > 1_000
    found = compare.compare_rows(rows, changed, ["id"])
    assert found.where("change = 'changed' and row_key % 50 = 0").count() == found.count() == 2_000


def test_joined_spans_cover_all_and_close_the_narrowest_gaps():
    spans = [(0, 9), (20, 29), (100, 109), (115, 119)]
    assert compare._joined_spans(spans, 2) == [(0, 29), (100, 119)]
    assert compare._joined_spans(spans, 1) == [(0, 119)]
    assert compare._joined_spans(spans) == spans and compare._joined_spans([]) == []
