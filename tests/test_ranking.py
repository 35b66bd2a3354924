"""Distributed rank and dense numbering against a plain-Python ranking."""

from __future__ import annotations

import random
from decimal import Decimal as D

import pytest

from gamemart.operators.ranking import with_position, with_rank


def _sql_rank(values, ascending=True, nulls_last=True):
    def key(v):
        if v is None:
            return (1 if nulls_last else -1, 0)
        return (0, v if ascending else -v)
    ordered = sorted(values, key=key)
    first = {}
    for i, v in enumerate(ordered, start=1):
        first.setdefault(v, i)
    return [first[v] for v in values]


@pytest.mark.parametrize("ascending,nulls_last", [(True, True), (False, True), (True, False), (False, False)])
def test_rank_with_ties_nulls_and_a_hot_value(spark, ascending, nulls_last):
    rng = random.Random(7)
    values = [D(rng.randint(0, 500)) / 4 for _ in range(1500)] + [D("12.25")] * 800 + [None] * 40
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v decimal(10,2)").repartition(7)
    got = {r.id: r.rank for r in with_rank(df, "v", ascending=ascending, nulls_last=nulls_last, partitions=5).collect()}
    want = _sql_rank(values, ascending, nulls_last)
    assert [got[i] for i in range(len(values))] == want


def test_position_is_dense_and_ordered(spark):
    rng = random.Random(3)
    ids = rng.sample(range(10 ** 12), 3000) + list(range(100))  # clustered and spread keys
    df = spark.createDataFrame([(i,) for i in ids], "k bigint").repartition(6)
    got = sorted((r.k, r.position) for r in with_position(df, ["k"], start=11, partitions=4).collect())
    assert [p for _, p in got] == list(range(11, 11 + len(ids)))


def test_position_multi_column_and_string_keys(spark):
    rows = [(a, n) for a in (5, 1, 9) for n in ("b", "a", "c")]
    df = spark.createDataFrame(rows, "a bigint, n string")
    got = [(r.a, r.n) for r in with_position(df, ["a", "n"]).orderBy("position").collect()]
    assert got == sorted(rows)
    names = spark.createDataFrame([(n,) for n in ("pear", "apple", "fig")], "n string")
    assert [r.n for r in with_position(names, ["n"]).orderBy("position").collect()] == ["apple", "fig", "pear"]


def test_many_partitions_number_every_row_once(spark):
    df = spark.range(300_000).selectExpr("id * 7919 % 300007 as k")
    out = with_position(df, ["k"], partitions=1000).selectExpr("min(position) lo", "max(position) hi", "count(distinct position) n", "corr(k, position) c").first()
    assert (out.lo, out.hi, out.n) == (1, 300_000, 300_000) and out.c > 0.999
