"""Streams against batch computations, including restarts from the checkpoint mid-stream."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from gamemart import schemas
from gamemart.operators.sales import earliest_copies
from gamemart.plans import catalogue as cat
from gamemart.plans import loads
from gamemart.sources.tables import read_table
from gamemart.sources.warehouse import Warehouse
from gamemart.streaming import payload_stream, sales_stream
from tests.conftest import sf_dir


def _landing(spark, df, parts: int) -> str:
    """Split a table, in its order, into `parts` files of a new landing folder."""
    folder = tempfile.mkdtemp(prefix="gamemart-landing-")
    rows = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = rows.approxQuantile("_i", [i / parts for i in range(1, parts)], 0.0)
    edges = [-1, *bounds, float("inf")]
    for i in range(parts):
        chunk = rows.where((F.col("_i") > edges[i]) & (F.col("_i") <= edges[i + 1])).orderBy("_i").drop("_i")
        chunk.coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return folder + "/part*"


class Boom(RuntimeError):
    pass


def _failing(handler, fail_epoch: int, after: bool):
    def wrapped(df, epoch):
        if epoch == fail_epoch and not after:
            raise Boom("stopped before the batch")
        handler(df, epoch)
        if epoch == fail_epoch and after:
            raise Boom("stopped after the batch")
    return wrapped


@pytest.mark.parametrize("after", [False, True])
def test_dedup_stream_restart_equals_batch(spark, after):
    feed = read_table(spark, sf_dir("sf0.01"), "game_sales")
    source = _landing(spark, feed, 4)
    root = tempfile.mkdtemp(prefix="gamemart-dedup-") + "/wh"
    wh = Warehouse.empty(spark, root)
    with pytest.raises(Exception):
        sales_stream.run_stream(spark, source, f"{root}/_checkpoint/dedup",
                                _failing(lambda df, e: sales_stream.dedup_batch(wh, df, e), 1, after))
    clean = sales_stream.stream_dedup(spark, source, root)
    want = earliest_copies(feed)
    assert clean.count() == want.count() == feed.select("sale_id").distinct().count()
    assert clean.exceptAll(want.select(*clean.columns)).count() == 0


@pytest.mark.parametrize("after", [False, True])
def test_totals_stream_restart_equals_batch(spark, after):
    feed = read_table(spark, sf_dir("sf0.01"), "game_sales")
    source = _landing(spark, feed, 3)
    root = tempfile.mkdtemp(prefix="gamemart-totals-") + "/wh"
    wh = Warehouse.empty(spark, root)
    with pytest.raises(Exception):
        sales_stream.run_stream(spark, source, f"{root}/_checkpoint/totals",
                                _failing(lambda df, e: sales_stream.totals_batch(wh, df, e), 1, after))
    got = {(r.platform_id, r.month): (r.total_units, r.total_revenue, r.late_sales)
           for r in sales_stream.stream_monthly_platform(spark, source, root).collect()}

    rows = [r.asDict() for r in feed.collect()]
    first = {}
    for i, r in enumerate(rows):
        key = (r["loaded_at"], i)
        if r["sale_id"] not in first or key < first[r["sale_id"]][0]:
            first[r["sale_id"]] = (key, r)
    want = {}
    for _, r in first.values():
        month = r["sale_date"].replace(day=1)
        nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        late = r["loaded_at"] >= dt.datetime.combine(nxt + dt.timedelta(days=45), dt.time())
        u, rev, n, lt = want.get((r["platform_id"], month), (0, None, 0, 0))
        if late:
            lt += 1
        else:
            u += r["units_sold"]
            n += 1
            if r["revenue_usd"] is not None:
                rev = r["revenue_usd"] if rev is None else rev + r["revenue_usd"]
        want[(r["platform_id"], month)] = (u, rev, n, lt)
    assert got == {k: (u, rev, lt) for k, (u, rev, n, lt) in want.items()}


def test_payload_stream_restart(spark):
    base = sf_dir("sf0.01")
    raw = read_table(spark, base, "app_details_raw")
    reviews = read_table(spark, base, "review_summaries_raw")
    source = _landing(spark, raw, 3)
    when = dt.datetime(2026, 2, 1)

    def run(root, fail):
        wh = Warehouse.from_delivered(spark, base, root)
        if fail:
            scores = cat.review_scores(reviews)
            with pytest.raises(Exception):
                sales_stream.run_stream(spark, source, f"{root}/_checkpoint",
                                        _failing(lambda df, e: payload_stream.payload_batch(wh, df, e, scores, when), 1, True),
                                        schema=schemas.LANDED)
        payload_stream.stream_payloads(spark, source, wh, reviews, when, f"{root}/_checkpoint")
        return wh

    clean = run(tempfile.mkdtemp(prefix="gamemart-ps-") + "/wh", False)
    restarted = run(tempfile.mkdtemp(prefix="gamemart-ps-") + "/wh", True)
    for t in ("publishers", "developers", "genres", "games", "game_genres"):
        a = sorted(map(tuple, clean.read(t).drop("created_at").collect()), key=str)
        b = sorted(map(tuple, restarted.read(t).drop("created_at").collect()), key=str)
        assert a == b, t
    apps = [r.steam_appid for r in restarted.read("games").collect() if r.steam_appid is not None]
    assert len(apps) == len(set(apps))
    loaded = payload_stream.loaded_games(restarted, read_table(spark, base, "games"))
    batch_wh = Warehouse.from_delivered(spark, base, tempfile.mkdtemp(prefix="gamemart-pb-") + "/wh")
    assert loaded.count() == loads.ingest_catalogue(batch_wh, raw, reviews, when).count()


def test_streams_compact_state_without_changing_results(spark):
    feed = read_table(spark, sf_dir("sf0.01"), "game_sales")
    source = _landing(spark, feed, 4)
    root = tempfile.mkdtemp(prefix="gamemart-compact-") + "/wh"
    clean = sales_stream.stream_dedup(spark, source, root, compact_every=2)
    assert len(Warehouse(spark, root).paths("clean_sales")) < 4
    assert clean.count() == feed.select("sale_id").distinct().count()
    assert clean.exceptAll(earliest_copies(feed).select(*clean.columns)).count() == 0


def test_streams_keep_a_sale_once_whatever_month_its_copies_name(spark):
    feed = read_table(spark, sf_dir("odd"), "game_sales")
    source = _landing(spark, feed, 3)
    clean = sales_stream.stream_dedup(spark, source, tempfile.mkdtemp(prefix="gamemart-once-") + "/wh")
    assert clean.count() == feed.select("sale_id").distinct().count()


def _unequal_files(spark) -> str:
    """Two files, the first much smaller, each with a copy of sale 1 loaded at the same time; rows are made up."""
    folder = tempfile.mkdtemp(prefix="gamemart-unequal-")
    day, loaded = dt.date(2024, 5, 3), dt.datetime(2024, 5, 4)
    for name, units, ids in (("part0", 5, range(1, 2)), ("part1", 9, range(1, 5_001))):
        rows = [(i, i, 1, 1, day, units, None, loaded) for i in ids]
        spark.createDataFrame(rows, schemas.GAME_SALES).coalesce(1).write.parquet(f"{folder}/{name}")
    return folder + "/part*"


def test_dedup_reads_small_files_together_in_their_order(spark):
    root = tempfile.mkdtemp(prefix="gamemart-together-") + "/wh"
    clean = sales_stream.stream_dedup(spark, _unequal_files(spark), root, max_files=None)
    assert Warehouse(spark, root).info("epoch") == ["0"]
    assert clean.count() == 5_000 and clean.where("sale_id = 1").first().units_sold == 5


def test_totals_read_small_files_together_in_their_order(spark):
    root = tempfile.mkdtemp(prefix="gamemart-together-") + "/wh"
    totals = sales_stream.stream_monthly_platform(spark, _unequal_files(spark), root, max_files=None)
    assert Warehouse(spark, root).info("epoch") == ["0"]
    assert [r.total_units for r in totals.collect()] == [5 + 9 * 4_999]


def test_responses_in_small_files_load_together_in_their_order(spark):
    base, folder = sf_dir("sf0.01"), tempfile.mkdtemp(prefix="gamemart-responses-")
    body = '{"77": {"success": true, "data": {"type": "game", "name": "%s"}}}'  # made up, as are the names
    for name, titles in (("part0", ["First"]), ("part1", ["Later"] * 500)):
        spark.createDataFrame([(77, dt.datetime(2026, 1, 1), body % t) for t in titles], schemas.LANDED).coalesce(1).write.parquet(f"{folder}/{name}")
    wh = Warehouse.from_delivered(spark, base, tempfile.mkdtemp(prefix="gamemart-together-") + "/wh")
    payload_stream.stream_payloads(spark, folder + "/part*", wh, read_table(spark, base, "review_summaries_raw"), dt.datetime(2026, 2, 1), f"{wh.root}/_checkpoint", max_files=None)
    assert wh.info("epoch") == ["0"]
    assert [r.title for r in wh.read("games").where("steam_appid = 77").collect()] == ["First"]
