"""Loads look up the warehouse's last audit, and deleting a genre removes its links."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from gamemart import schemas
from gamemart.plans import loads
from gamemart.plans.integrity import IntegrityError, cascade_delete_genres, store_audit
from gamemart.sources.warehouse import Warehouse
from tests.edge import edge_tables


def test_loads_refuse_after_an_audit_with_violations(spark):
    db = edge_tables(spark)
    db = db.with_tables(sales=db.sales.dropDuplicates(["sale_id"]))
    wh = Warehouse.create(spark, tempfile.mkdtemp(prefix="gamemart-audit-") + "/wh", {t: df for t, df in db.as_dict().items() if t != "sales"})
    landed = spark.createDataFrame([], schemas.LANDED)
    orphaned = db.with_tables(games=db.games.where("game_id > 1"))
    assert {(r["table_name"], r["rule"]) for r in store_audit(orphaned, wh).collect()} == {("game_genres", "orphan"), ("game_sales", "orphan")}
    for load in (lambda: loads.reload_sales_fact(db, wh), lambda: loads.ingest_catalogue(wh, landed, landed, dt.datetime(2026, 1, 1))):
        with pytest.raises(IntegrityError, match="audit"):
            load()
    assert not wh.paths("sales")
    assert store_audit(db, wh).count() == 0
    assert loads.reload_sales_fact(db, wh).first()["row_count"] == 6


def test_deleting_a_genre_removes_its_links(spark):
    db = edge_tables(spark)
    left = cascade_delete_genres(db, spark.createDataFrame([(2,), (2,), (77,)], "genre_id bigint"))
    assert sorted(r["genre_id"] for r in left.genres.collect()) == [1, 3, 4]
    assert sorted(map(tuple, left.game_genres.collect())) == [(1, 1), (1, 3), (2, 4), (4, 4)]
    assert left.games.count() == db.games.count()
