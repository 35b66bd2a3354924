"""Views, stored reports, portable types and snapshot round trips."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile
from decimal import Decimal as D

from gamemart import schemas
from gamemart.plans import publish, reports
from gamemart.sources import snapshot
from gamemart.sources.tables import load_star
from tests.conftest import sf_dir
from tests.edge import edge_tables


def test_views_equal_the_reports_and_show_added_sales(spark, tmp_path):
    for name, table in edge_tables(spark).as_dict().items():
        table.write.parquet(f"{tmp_path}/{'game_sales' if name == 'sales' else name}.parquet")
    counts = {r.view_name: r.row_count for r in publish.publish_views(spark, str(tmp_path)).collect()}
    assert counts == {"vw_executive_summary": 5, "vw_platform_performance": 4, "vw_genre_revenue": 4}
    builds = {"vw_executive_summary": reports.executive_sale_rows, "vw_platform_performance": reports.platform_quarter_performance, "vw_genre_revenue": reports.genre_revenue}
    for name, build in builds.items():
        report = build(load_star(spark, str(tmp_path)))
        assert spark.table(name).columns == report.columns and collections.Counter(spark.table(name).collect()) == collections.Counter(report.collect())
    sale = [(99, 1, 2, 1, dt.date(2024, 5, 1), 1, D("8.00"), dt.datetime(2024, 6, 1))]
    spark.createDataFrame(sale, schemas.INPUT_SCHEMAS["game_sales"]).write.mode("append").parquet(f"{tmp_path}/game_sales.parquet")
    assert [spark.table(name).count() for name in builds] == [6, 5, 4]
    assert spark.sql("select sum(revenue_usd) from vw_genre_revenue").first()[0] == D("444.00")


def test_portable_types(spark):
    s = schemas.INPUT_SCHEMAS["games"]
    df = spark.createDataFrame([
        (1, 10, "A", 1, 1, dt.date(2020, 1, 2), D("9.99"), D("50.50"), True, dt.datetime(2022, 1, 1, 3, 4, 5)),
        (2, None, "B", None, None, None, None, None, None, dt.datetime(2022, 1, 1, 3, 4, 5, 120)),
        (3, 11, "C", 1, 1, None, D("0.00"), None, False, None),
    ], s)
    got = [tuple(r) for r in snapshot.to_portable_types(df).orderBy("game_id").collect()]
    assert got[0] == (1, 10, "A", 1, 1, "2020-01-02", 9.99, 50.5, 1, "2022-01-01T03:04:05")
    assert got[1][-1] == "2022-01-01T03:04:05.000120" and got[1][5] is None and got[1][8] is None
    assert got[2][8] == 0 and got[2][-1] is None


def test_snapshot_round_trip_and_absent_tables(spark):
    db = load_star(spark, sf_dir("odd"))
    tables = snapshot.star_as_snapshot_tables(db)
    path = tempfile.mkdtemp(prefix="gamemart-snap-") + "/s"
    manifest = [tuple(r) for r in snapshot.export_snapshot(tables, path).orderBy("position").collect()]
    assert [m[0] for m in manifest] == list(snapshot.SNAPSHOT_ORDER)
    restored = snapshot.restore_snapshot(spark, path)
    for name, df in tables.items():
        assert collections.Counter(map(tuple, restored[name].collect())) == collections.Counter(map(tuple, df.collect())), name
    partial = tempfile.mkdtemp(prefix="gamemart-snap-") + "/s"
    snapshot.export_snapshot({k: v for k, v in tables.items() if k not in ("genres", "sales")}, partial)
    counts = {r.table_name: r.row_count for r in snapshot.restored_counts(snapshot.restore_snapshot(spark, partial)).collect()}
    assert counts["genres"] == 0 and counts["sales"] == 0 and counts["games"] == tables["games"].count()


def test_a_larger_table_is_exported_in_more_files(spark, monkeypatch):
    monkeypatch.setattr(snapshot, "ROWS_PER_FILE", 100)
    sales = load_star(spark, sf_dir("sf0.001")).sales
    path = tempfile.mkdtemp(prefix="gamemart-snap-") + "/s"
    snapshot.export_snapshot({"sales": sales}, path)
    sizes = [r["count"] for r in spark.read.parquet(f"{path}/sales").groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == sales.count() and max(sizes) < 1_000 < sum(sizes)


def test_stored_reports_match_direct(spark):
    db = edge_tables(spark)
    out = tempfile.mkdtemp(prefix="gamemart-reports-") + "/r"
    counts = {r.report: r.row_count for r in publish.run_reports(db, out).collect()}
    assert set(counts) == set(reports.REPORTS) and counts["platform_revenue"] == 3
    stored = spark.read.parquet(f"{out}/platform_revenue").orderBy("platform").collect()
    assert [tuple(r) for r in stored] == sorted(tuple(r) for r in reports.platform_revenue(db).collect())
