"""Hot-key split joins against plain joins on a feed where one key holds a third of the rows."""

from __future__ import annotations

import collections

import pytest

from gamemart.operators.skew import hot_keys, split_hot_join


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows for the test: key 7 holds a third of the fact; key 99 has no dimension row.
    rows = [(i, 7 if i % 3 == 0 else i % 50, i % 5) for i in range(3000)] + [(5000, 99, 1)]
    fact = spark.createDataFrame(rows, "sale_id bigint, k bigint, v bigint")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(50)] + [(7, "second")], "k bigint, name string")
    return fact, dim


def test_hot_keys_finds_the_heavy_key(skewed):
    fact, _ = skewed
    assert hot_keys(fact, "k", share=0.1) == [7]
    assert hot_keys(fact.limit(0), "k") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(skewed, how):
    fact, dim = skewed
    plain = collections.Counter(map(tuple, fact.join(dim, "k", how).collect()))
    split = split_hot_join(fact, dim, "k", how, hot_keys(fact, "k", share=0.1), buckets=8, salt_source="sale_id")
    assert collections.Counter(map(tuple, split.select(*fact.join(dim, "k", how).columns).collect())) == plain


def test_hot_rows_spread_over_buckets(skewed):
    import contextlib
    import io

    fact, dim = skewed
    split = split_hot_join(fact, dim, "k", "inner", [7], buckets=8, salt_source="sale_id")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        split.explain()
    assert "_salt" in out.getvalue()
    salts = fact.where("k = 7").selectExpr("pmod(xxhash64(sale_id), 8) AS s").distinct().count()
    assert salts == 8
