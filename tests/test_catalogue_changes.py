"""History and refresh of the catalogue, merged companies and the refresh of all tables. Responses and names are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal as D

import pytest

from gamemart import schemas
from gamemart.plans import catalogue as cat
from gamemart.plans import catalogue_changes as changes
from gamemart.plans import companies, warehouse_refresh
from gamemart.plans.integrity import IntegrityError
from gamemart.sources.tables import load_star, read_table
from gamemart.sources.warehouse import Warehouse
from tests.conftest import rows_of, sf_dir
from tests.edge import edge_tables

DAY = [dt.datetime(2026, 1, d) for d in range(1, 10)]


def response(appid: int, day: int, name="Game", **data) -> tuple:
    listed = {"type": "game", "name": name, "publishers": ["Acme"], "developers": ["Dev"], "genres": [{"description": "RPG"}], "price_overview": {"initial": 999}} | data
    return appid, DAY[day], json.dumps({str(appid): {"success": True, "data": {k: v for k, v in listed.items() if v is not None}}})


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="gamemart-changes-") + "/wh"


@pytest.fixture(scope="module")
def small(spark):
    return edge_tables(spark)


def test_a_state_that_returns_is_a_new_version(spark):
    rows = [response(1, 0), response(1, 1), response(1, 2, price_overview={"initial": 499}), response(1, 4), (1, DAY[3], "no JSON"),
            response(1, 5, publishers=[]), response(1, 6, publishers=["Unknown"]), response(2, 0, name="B"), response(2, 0, name="A")]
    raw = spark.createDataFrame([*rows[::-1], *rows], schemas.LANDED)
    got = sorted(changes.catalogue_history(changes.listed_responses(raw)).collect(), key=lambda r: (r["appid"], r["version"]))
    assert [(r["appid"], r["version"], r["valid_from"], r["valid_to"], r["title"], r["publisher"], r["base_price_usd"]) for r in got] == [
        (1, 1, DAY[0], DAY[2], "Game", "Acme", D("9.99")), (1, 2, DAY[2], DAY[4], "Game", "Acme", D("4.99")), (1, 3, DAY[4], DAY[5], "Game", "Acme", D("9.99")),
        (1, 4, DAY[5], None, "Game", "Unknown", D("9.99")), (2, 1, DAY[0], None, "A", "Acme", D("9.99"))]
    then = changes.state_at(changes.catalogue_history(changes.listed_responses(raw)), "2026-01-03 12:00:00").collect()
    assert {(r["appid"], r["version"]) for r in then} == {(1, 2), (2, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_a_reading_in_order(spark, folder):
    raw = read_table(spark, sf_dir(folder), "app_details_raw")
    valid = cat.valid_game_responses(raw, keep_body=True)
    chosen = {}
    for r in valid.collect():
        key = (r["appid"], r["fetched_at"])
        chosen[key] = min(chosen.get(key, r), r, key=lambda x: x["body"])
    states = cat.app_fields(spark.createDataFrame(list(chosen.values()), valid.schema)).collect()
    want, before = [], {}
    for r in sorted(states, key=lambda r: (r["appid"], r["fetched_at"])):
        state = [r[c] for c in changes.LISTED]
        if before.get(r["appid"]) != state:
            if r["appid"] in before:
                want[-1][3] = r["fetched_at"]
            want.append([r["appid"], want[-1][1] + 1 if r["appid"] in before else 1, r["fetched_at"], None, *state])
        before[r["appid"]] = state
    got = changes.catalogue_history(changes.listed_responses(raw)).orderBy("appid", "version").collect()
    assert [list(r) for r in got] == want and len(want) > 0


def test_refresh_updates_what_the_store_lists(spark, small):
    wh = Warehouse.create(spark, new_folder(), {t: df for t, df in small.as_dict().items() if t != "sales"})
    raw = spark.createDataFrame([
        response(101, 0, name="Old name"), response(101, 3, name=" Alpha 2 ", publishers=["New Co"], genres=[{"description": "RPG"}, {"description": "Puzzle"}], release_date={"date": "9 Dec, 2020"}),
        response(102, 2, name="Beta", publishers=None, developers=[], genres=None, price_overview=None, release_date={"date": "soon"}),
        response(999, 2, publishers=["Elsewhere"]),
    ], schemas.LANDED)
    summary = lambda total, good: json.dumps({"query_summary": {"total_reviews": total, "total_positive": good}})
    reviews = spark.createDataFrame([(101, DAY[1], summary(10, 1)), (101, DAY[2], summary(10, 7)), (102, DAY[1], summary(0, 0)), (103, DAY[1], summary(4, 1))], schemas.LANDED)
    before = {r["game_id"]: r for r in wh.read("games").collect()}
    got = {r["game_id"]: r for r in changes.refresh_catalogue(wh, raw, reviews).collect()}
    assert tuple(got[1]) == (1, "Alpha 2", "New Co", "Dev", ["Puzzle", "RPG"], False, dt.date(2020, 12, 9), D("9.99"), D("70.00"))
    assert tuple(got[2]) == (2, "Beta", "Acme", "Dev", ["Action"], False, None, D("20.00"), D("80.00"))
    assert got[3]["positive_review_pct"] == D("25.00") and got[3]["title"] == "Gamma"
    after = {r["game_id"]: r for r in wh.read("games").collect()}
    assert after[5] == before[5] and after[1]["created_at"] == before[1]["created_at"]
    assert "Elsewhere" not in [r["name"] for r in wh.read("publishers").collect()]

    state = {t: sorted(rows_of(wh.read(t)), key=repr) for t in ("games", "game_genres", "publishers", "developers", "genres")}
    changes.refresh_catalogue(wh, raw, reviews)
    assert state == {t: sorted(rows_of(wh.read(t)), key=repr) for t in state}


def test_alike_companies_become_one(spark, small):
    publishers = spark.createDataFrame([(7, "ACME　 inc", "Chile", 1990), (1, "Acme", None, None), (3, "acme ", "Peru", None), (2, "Bolt", None, None), (9, "Acme Inc", None, None), (4, "Ac me", None, None)], schemas.INPUT_SCHEMAS["publishers"])
    games = small.games.replace({2: 3}, subset=["publisher_id"])
    wh = Warehouse.create(spark, new_folder(), {**{t: df for t, df in small.as_dict().items() if t != "sales"}, "publishers": publishers, "games": games})
    got = {tuple(r) for r in companies.merge_companies(wh).where("table_name = 'publishers'").collect()}
    assert got == {("publishers", i, n, s, g) for i, n, s, g in [(7, "ACME　 inc", 7, 0), (1, "Acme", 1, 2), (3, "acme ", 1, 2), (2, "Bolt", 2, 0), (9, "Acme Inc", 7, 0), (4, "Ac me", 4, 0)]}
    assert {tuple(r) for r in wh.read("publishers").collect()} == {(7, "ACME　 inc", "Chile", 1990), (1, "Acme", "Peru", None), (2, "Bolt", None, None), (4, "Ac me", None, None)}
    assert {r["game_id"]: r["publisher_id"] for r in wh.read("games").collect()} == {1: 1, 2: 1, 3: 1, 4: None, 5: 1}
    again = companies.merge_companies(wh).collect()
    assert all(r["surviving_id"] == r["company_id"] for r in again)


def test_delivered_companies_keep_their_games(spark):
    wh = Warehouse.from_delivered(spark, sf_dir("odd"), new_folder())
    total = wh.read("games").where("publisher_id is not null").count()
    merged = companies.merge_companies(wh)
    names = [" ".join(r["name"].lower().split()) for r in wh.read("publishers").collect()]
    assert len(names) == len(set(names)) < merged.where("table_name = 'publishers'").count()
    assert merged.where("table_name = 'publishers'").groupBy().sum("games").first()[0] == total


def test_all_tables_switch_together(spark, monkeypatch):
    base = sf_dir("odd")
    raw, reviews, feed = (read_table(spark, base, n) for n in ("app_details_raw", "review_summaries_raw", "game_sales"))
    wh = Warehouse.from_delivered(spark, base, new_folder())
    start = wh.version(refresh=True)
    games = wh.read("games").count()

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # after the catalogue is loaded
        patch.setattr(warehouse_refresh, "reload_sales_fact", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse_refresh.refresh_warehouse(wh, raw, reviews, feed, DAY[0])
    with monkeypatch.context() as patch:
        patch.setattr(warehouse_refresh, "key_violations", lambda tables: tables["games"].limit(1))
        with pytest.raises(IntegrityError):
            warehouse_refresh.refresh_warehouse(wh, raw, reviews, feed, DAY[0])
    assert wh.version(refresh=True) == start and wh.read("games").count() == games

    first = {r["table_name"]: r for r in warehouse_refresh.refresh_warehouse(wh, raw, reviews, feed, DAY[0]).collect()}
    assert set(first) == set(schemas.STAR_ORDER) and wh.version() == start + 1
    assert all(wh.read(t).count() == r["row_count"] for t, r in first.items())
    assert first["games"]["row_count"] == games + first["games"]["rows_added"] > games and first["sales"]["rows_added"] == first["sales"]["row_count"]
    second = {r["table_name"]: r for r in warehouse_refresh.refresh_warehouse(wh, raw, reviews, feed, DAY[1]).collect()}
    assert {t: r["row_count"] for t, r in second.items()} == {t: r["row_count"] for t, r in first.items()}
    assert [t for t, r in second.items() if r["rows_added"]] == ["sales"]


def test_key_violations_are_found(spark, small):
    tables = {**small.as_dict(), "sales": small.sales.drop("loaded_at").dropDuplicates(["sale_id"])}
    assert warehouse_refresh.key_violations(tables).count() == 0
    broken = {**tables, "games": tables["games"].where("game_id > 1"), "genres": tables["genres"].unionByName(tables["genres"].limit(1))}
    assert {r["problem"] for r in warehouse_refresh.key_violations(broken).collect()} == {"genres repeats", "game_genres.game_id has no parent", "sales.game_id has no parent"}
