"""Integrity checks against brute force, and the laws of the write jobs."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gamemart.plans import catalogue as cat
from gamemart.plans import integrity, loads
from gamemart.sources.tables import load_star, read_table
from gamemart.sources.warehouse import Warehouse
from tests.conftest import sf_dir
from tests.edge import edge_tables


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"gamemart-{prefix}-") + "/wh"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_checks_match_brute_force(spark, folder):
    db = load_star(spark, sf_dir(folder))
    tables = integrity._tables(db)
    data = {t: [r.asDict() for r in df.collect()] for t, df in tables.items()}

    want_rows = collections.Counter()
    for t, rows in data.items():
        for r in rows:
            rid = (f"{r['game_id']},{r['genre_id']}" if r["game_id"] is not None and r["genre_id"] is not None else None) \
                if t == "game_genres" else (None if r[integrity.FIRST_COLUMN[t]] is None else str(r[integrity.FIRST_COLUMN[t]]))
            for c in integrity.NOT_NULL.get(t, []):
                if r[c] is None:
                    want_rows[(t, "not_null", c, rid)] += 1
            for c in integrity.NON_NEGATIVE.get(t, []):
                if r[c] is not None and r[c] < 0:
                    want_rows[(t, "non_negative", c, rid)] += 1
            for c, n in integrity.MAX_LENGTH.get(t, {}).items():
                if r.get(c) is not None and len(r[c]) > n:
                    want_rows[(t, "max_length", c, rid)] += 1
            for c, (lo, hi) in integrity.RANGES.get(t, {}).items():
                if r.get(c) is not None and not lo <= r[c] <= hi:
                    want_rows[(t, "range", c, rid)] += 1
    got_rows = collections.Counter(tuple(r) for r in integrity.row_rule_violations(db).collect())
    assert got_rows == want_rows

    want_dups = {}
    for t, key in integrity.UNIQUE_KEYS:
        counts = collections.Counter(tuple(r[c] for c in key) for r in data[t] if all(r[c] is not None for c in key))
        for k, n in counts.items():
            if n > 1:
                want_dups[(t, ",".join(key), ",".join(str(x) for x in k))] = n
    got_dups = {(r[0], r[1], r[2]): r[3] for r in integrity.duplicate_key_violations(db).collect()}
    assert got_dups == want_dups

    want_orphans = collections.Counter()
    for child, col, parent in integrity.FOREIGN_KEYS:
        keys = {r[integrity.FIRST_COLUMN[parent]] for r in data[parent]}
        for r in data[child]:
            if r[col] is not None and r[col] not in keys:
                rid = f"{r['game_id']},{r['genre_id']}" if child == "game_genres" else str(r[integrity.FIRST_COLUMN[child]])
                want_orphans[(child, col, rid, r[col])] += 1
    assert collections.Counter(tuple(r) for r in integrity.orphan_foreign_keys(db).collect()) == want_orphans

    audit = {(r.table_name, r.rule, r.columns): r.violations for r in integrity.integrity_audit(db).collect()}
    assert audit.get(("game_sales", "duplicate", "sale_id"), 0) == sum(
        1 for k in want_dups if k[0] == "game_sales" and k[1] == "sale_id")


def test_cascade_delete(spark):
    db = edge_tables(spark)
    ids = spark.createDataFrame([(2,), (5,), (99,)], "game_id bigint")
    result = integrity.cascade_delete_games(db, ids)
    assert sorted(tuple(r) for r in result.outcome.collect()) == [(2, "blocked", 0), (5, "deleted", 1)]
    assert sorted(r.game_id for r in result.games.collect()) == [1, 2, 3, 4]
    assert result.game_genres.where("game_id = 5").count() == 0 and result.game_genres.count() == 5


def test_readiness_stops_empty_dimensions(spark):
    db = edge_tables(spark)
    empty = db.with_tables(countries=db.countries.limit(0))
    assert [tuple(r) for r in integrity.dimension_readiness(empty).orderBy("table_name").collect()] == [
        ("countries", 0, False), ("games", 5, True), ("platforms", 3, True)]
    wh = Warehouse.empty(spark, _fresh("ready"))
    with pytest.raises(integrity.IntegrityError):
        loads.reload_sales_fact(empty, wh)
    assert wh.version(refresh=True) == 0


def test_restart_equals_uninterrupted_load(spark):
    base = sf_dir("sf0.01")
    raw, reviews = read_table(spark, base, "app_details_raw"), read_table(spark, base, "review_summaries_raw")
    when = dt.datetime(2026, 1, 31)
    whole = Warehouse.from_delivered(spark, base, _fresh("whole"))
    loads.ingest_catalogue(whole, raw, reviews, when)
    for stop_after in (1, 3, 5):
        wh = Warehouse.from_delivered(spark, base, _fresh("restart"))
        state = loads.ingest_with_restart(wh, raw, reviews, when, stop_after=stop_after)
        assert state.count() == whole.read("games").count()
        for t in ("publishers", "developers", "genres", "games", "game_genres"):
            a = sorted(map(tuple, wh.read(t).collect()), key=str)
            b = sorted(map(tuple, whole.read(t).collect()), key=str)
            assert a == b, t
    before = {r.game_id: tuple(r) for r in read_table(spark, base, "games").collect()}
    after = {r.game_id: tuple(r) for r in whole.read("games").collect()}
    assert all(after[k] == v for k, v in before.items())
    apps = [r.steam_appid for r in whole.read("games").collect() if r.steam_appid is not None]
    assert len(apps) == len(set(apps))


def test_daily_loads_match_one_load_in_day_order(spark):
    base = sf_dir("sf0.01")
    raw, reviews = read_table(spark, base, "app_details_raw"), read_table(spark, base, "review_summaries_raw")
    wh = Warehouse.from_delivered(spark, base, _fresh("daily"))
    got = {r.steam_appid: (r.load_day, r.game_id) for r in loads.ingest_by_day(wh, raw, reviews).collect()}
    games = read_table(spark, base, "games")
    winners = cat.new_apps_only(cat.winning_responses(raw), games).select("appid", F.to_date("fetched_at").alias("d")).collect()
    start = games.agg(F.max("game_id")).first()[0]
    expected = {w.appid: (w.d, start + i) for i, w in enumerate(sorted(winners, key=lambda w: (w.d, w.appid)), start=1)}
    assert got == expected
    # every landing day has one record, also a day without new games, with its own counts
    landed = {r.d.isoformat(): r.n for r in raw.groupBy(F.to_date("fetched_at").alias("d")).agg(F.countDistinct("appid").alias("n")).collect()}
    records = {r["info"]["load_day"]: r["info"] for r in wh.log() if r["info"] and "load_day" in r["info"]}
    new = collections.Counter(day.isoformat() for day, _ in expected.values())
    assert {d: (int(r["inserted"]), int(r["skipped"])) for d, r in records.items()} == {d: (new[d], n - new[d]) for d, n in landed.items()}


def test_load_without_new_games_records_its_counts(spark):
    base = sf_dir("odd")
    raw, reviews = read_table(spark, base, "app_details_raw"), read_table(spark, base, "review_summaries_raw")
    wh = Warehouse.from_delivered(spark, base, _fresh("nothing-new"))
    unknown = raw.where("body is null")
    assert loads.ingest_catalogue(wh, unknown, reviews, dt.datetime(2026, 1, 1)).count() == 0
    assert (wh.log()[-1]["info"]["inserted"], wh.log()[-1]["info"]["skipped"]) == ("0", str(unknown.select("appid").distinct().count()))


def test_sales_reload_and_quarantine(spark):
    db = load_star(spark, sf_dir("odd"))
    wh = Warehouse.empty(spark, _fresh("reload"))
    totals = loads.reload_sales_fact(db, wh).first()
    fact = wh.read("sales")
    ids = sorted(r.sale_id for r in fact.select("sale_id").collect())
    assert ids == list(range(1, len(ids) + 1)) and totals.row_count == len(ids)
    quarantined = loads.sales_quarantine(db)
    distinct_sales = db.sales.select("sale_id").distinct().count()
    assert quarantined.count() + totals.row_count == distinct_sales
    assert fact.where((F.col("units_sold") < 0) | F.col("revenue_usd").isNull() | (F.col("revenue_usd") < 0)).count() == 0
    reasons = {r.reason for r in quarantined.collect()}
    assert reasons <= {"unknown_game", "unknown_platform", "unknown_country", "negative_units", "missing_revenue",
                       "negative_revenue"}


def test_seed_and_create(spark):
    base = sf_dir("sf0.01")
    wh = Warehouse.empty(spark, _fresh("seed"))
    p, c, g = (read_table(spark, base, n) for n in ("platforms", "countries", "genres"))
    seeded = loads.seed_dimensions(wh, p, c, g)
    by_table = collections.defaultdict(list)
    for r in seeded.collect():
        by_table[r.table_name].append((r.id, r.name))
    want = [r.name for r in g.orderBy("genre_id").collect()]
    assert [n for _, n in sorted(by_table["genres"])] == want
    assert sorted(i for i, _ in by_table["countries"]) == list(range(1, 19))
    with pytest.raises(integrity.IntegrityError):
        loads.seed_dimensions(wh, p, c, g)
    delivered = {n: read_table(spark, base, n) for n in
                 ("publishers", "developers", "genres", "platforms", "countries", "games", "game_genres", "game_sales")}
    cols = loads.create_star_tables(spark, delivered, tempfile.mkdtemp(prefix="gamemart-ddl-"), database="gamemart_test")
    sales = [r for r in cols.collect() if r.table_name == "sales"]
    assert [r.column_name for r in sales] == ["sale_id", "game_id", "platform_id", "country_id", "sale_date",
                                              "units_sold", "revenue_usd"]
    assert not any(r.nullable for r in sales)
    assert spark.table("gamemart_test.games").count() == 0


def test_created_tables_follow_the_delivered_files(spark):
    base = _fresh("delivered")
    for name in ("publishers", "developers", "genres", "platforms", "countries", "games", "game_genres", "game_sales"):
        df = read_table(spark, sf_dir("sf0.001"), name).limit(1)
        if name == "platforms":
            df = df.withColumn("launch_year", df.launch_year.cast("smallint"))
        df.write.parquet(f"{base}/{name}.parquet")
    types = {(r.table_name, r.column_name): r.data_type for r in loads.run_star_tables_create(spark, base).collect()}
    assert types["platforms", "launch_year"] == "smallint"


def test_compaction_keeps_rows_and_reads_one_version(spark):
    wh = Warehouse.empty(spark, _fresh("compact"))
    for i in range(3):
        wh.commit({"genres": ("append", spark.createDataFrame([(i, f"g{i}")], "genre_id bigint, name string"))})
    before = sorted(map(tuple, wh.read("genres").collect()))
    assert len(wh.paths("genres")) == 3
    wh.compact("genres")
    assert len(wh.paths("genres")) == 1
    assert sorted(map(tuple, wh.read("genres").collect())) == before == [(0, "g0"), (1, "g1"), (2, "g2")]
