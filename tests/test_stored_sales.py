"""Deliveries, stored sets of games and split targets, against reference SQL and by their laws."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from gamemart.plans import active_games, deliveries, stored_sales_sql, targets
from gamemart.plans.fact_reports import accepted_sales
from gamemart.plans.integrity import IntegrityError
from gamemart.sources.tables import load_star
from gamemart.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, duck_for, rows_of, sf_dir
from tests.edge import edge_tables


def new_warehouse(spark) -> Warehouse:
    return Warehouse.empty(spark, tempfile.mkdtemp(prefix="gamemart-stored-") + "/wh")


@pytest.mark.parametrize("run,sql", [
    (deliveries.run_sales_incremental_load, stored_sales_sql.SALES_INCREMENTAL_LOAD_SQL), (active_games.run_active_games, stored_sales_sql.ACTIVE_GAMES_SQL),
    (targets.run_sales_target_split, stored_sales_sql.SALES_TARGET_SPLIT_SQL),
], ids=["deliveries", "active_games", "targets"])
def test_matches_reference_sql(spark, run, sql):
    assert_same_rows(run(spark, sf_dir("odd")), duck_for(sf_dir("odd")).execute(sql).fetchall())


def test_deliveries_load_once_and_resume(spark, monkeypatch):
    db, wh = edge_tables(spark), new_warehouse(spark)
    # sale 3 arrives again with the second delivery, then once more with the third
    more = db.sales.where("sale_id = 3").limit(1).withColumn("loaded_at", F.lit(dt.datetime(2023, 7, 1)).cast("timestamp_ntz"))
    db = db.with_tables(sales=db.sales.unionByName(more))
    deliveries.load_deliveries(db, wh, dt.date(2023, 6, 1))
    fact = sorted(rows_of(wh.read("sales")))
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            deliveries.load_deliveries(db, wh)
    assert deliveries.ledger(wh).count() == 1
    got = deliveries.load_deliveries(db, wh).orderBy("delivery_date").collect()
    assert [(r["delivered_rows"], r["repeated_rows"], r["accepted_sales"]) for r in got] == [(6, 0, 6), (1, 1, 0), (1, 1, 0)]
    assert deliveries.load_deliveries(db, wh).count() == 3 and sorted(rows_of(wh.read("sales"))) == fact
    with pytest.raises(IntegrityError):
        deliveries.load_deliveries(db.with_tables(platforms=db.platforms.limit(0)), new_warehouse(spark))


def test_sets_of_games_answer_any_grain(spark):
    sales = accepted_sales(load_star(spark, sf_dir("odd")))
    wh = new_warehouse(spark)
    active_games.add_game_sets(wh, sales.where("sale_date < '2024-06-15'"))
    sets = active_games.add_game_sets(wh, sales.where("sale_date >= '2024-03-01'"))  # some sales come twice
    year = F.year("month").alias("year")
    got = active_games.count_games(sets.select("*", year), "year")
    assert_same_rows(got, rows_of(sales.groupBy(F.year("sale_date")).agg(F.countDistinct("game_id"))))


def test_parts_add_up_and_stay_near_their_quota(spark):
    rng = random.Random(4)
    rows = [(g, m, rng.choice([0, 1, 1, 7, rng.randint(0, 10**9)])) for g in range(12) for m in range(9)] + [(g, 9, 1) for g in range(12)]
    total = lambda g: 10 ** (g % 6) + g
    members = spark.createDataFrame([(*r, total(r[0])) for r in rows], "grp int, member int, units bigint, total bigint")
    got = targets.apportion(members, F.col("total"), "units", "member", ["grp"], "part").collect()
    for g in range(12):
        own = [r for r in got if r["grp"] == g]
        weight = sum(r["units"] for r in own)
        assert sum(r["part"] for r in own) == total(g)
        assert all(abs(r["part"] - Fraction(total(g) * r["units"], weight)) < 1 for r in own)
