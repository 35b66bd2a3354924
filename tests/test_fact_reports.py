"""Reports on accepted sales, with answers worked out by hand on the small star schema."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from gamemart import schemas
from gamemart.operators.sales import distinct_sales, earliest_copies
from gamemart.plans import dashboard, fact_reports, loads, measures, reports
from gamemart.sources.warehouse import Warehouse
from tests.edge import edge_tables


@pytest.fixture(scope="module")
def db(spark):
    return edge_tables(spark)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_monthly_fact_sums_each_sale_once(spark, db, tmp_path):
    out = fact_reports.monthly_sales_fact(db, Warehouse.empty(spark, str(tmp_path / "w")))
    jan, feb, apr = (dt.date(2023, m, 1) for m in (1, 2, 4))
    assert rows(out, "game_id", "platform_id") == [
        (1, 1, 1, jan, 10, D("100.00"), 1), (1, 3, 1, apr, 0, D("0.00"), 1), (2, 1, 2, jan, 2, D("40.00"), 1),
        (2, 2, 1, feb, 3, D("60.00"), 1), (3, 2, 1, feb, 7, D("0.00"), 1), (4, 1, 2, apr, 4, D("20.00"), 1)]


def test_calendar_has_every_day_and_one_row_for_the_rest(db):
    out = {r[0]: tuple(r)[1:] for r in fact_reports.dashboard_calendar(db, end=dt.date(2023, 3, 31)).collect()}
    assert len(out) == 91 and out[None] == (None, None, None, None, D("20.00"), 4)
    assert out[dt.date(2023, 1, 10)] == (2023, 1, "janeiro", "T1", D("100.00"), 10)
    assert out[dt.date(2023, 3, 1)] == (2023, 3, "março", "T1", None, None)


def test_net_revenue_is_unknown_where_the_cut_is(db):
    cut = F.when(F.col("platform_id") == 1, D("30.00")).when(F.col("platform_id") == 2, D("12.50")).cast("decimal(5,2)")
    out = fact_reports.publisher_net_revenue(db.with_tables(platforms=db.platforms.withColumn("revenue_cut_pct", cut)))
    assert rows(out, "publisher", "platform") == [
        (None, "P1", D("20.00"), D("14.00")), ("Acme", "P1", D("140.00"), D("98.00")), ("Acme", "P2", D("60.00"), D("52.50")),
        ("Acme", "P3", D("0.00"), None), ("Bolt", "P2", D("0.00"), D("0.00"))]


def test_cohorts_follow_the_release_quarter(db):
    released = F.when(F.col("game_id") == 1, F.lit(dt.date(2022, 12, 15))).when(F.col("game_id") == 2, F.lit(dt.date(2022, 10, 1)))
    out = fact_reports.release_cohort_revenue(db.with_tables(games=db.games.withColumn("release_date", released)))
    cohort = dt.date(2022, 10, 1)
    assert rows(out, "months_since_release") == [
        (cohort, 1, 1, 10, D("100.00"), D("100.00")), (cohort, 3, 1, 2, D("40.00"), D("140.00")),
        (cohort, 4, 2, 3, D("60.00"), D("200.00"))]


def test_concentration_ranks_without_gaps_and_ends_at_one(db):
    out = rows(fact_reports.revenue_concentration(db), "revenue_rank")
    assert [r[:4] for r in out] == [(1, "Alpha", D("100.00"), 1), (2, "Beta", D("100.00"), 2), (4, "Delta", D("20.00"), 3), (3, "Gamma", D("0.00"), 4)]
    assert [round(r[4], 6) for r in out] == [0.454545, 0.909091, 1.0, 1.0]


def test_developer_growth_keeps_its_rows_in_a_narrower_range(db):
    months = [dt.date(2023, m, 1) for m in range(1, 5)]
    out = rows(fact_reports.developer_growth(db, first=months[0], last=months[3]), "month")
    assert out == [
        ("Dev", months[0], D("140.00"), None, None), ("Dev", months[1], D("60.00"), D("140.00"), pytest.approx(-80 / 140)),
        ("Dev", months[2], None, D("60.00"), -1.0), ("Dev", months[3], D("20.00"), None, None)]
    assert rows(fact_reports.developer_growth(db, first=months[1], last=months[2]), "month") == out[1:3]
    alpha = rows(fact_reports.developer_growth(db, ("Dev",), ("Alpha",), months[0], months[3]), "month")
    assert [r[1:4] for r in alpha] == [(months[0], D("100.00"), None), (months[1], None, D("100.00")), (months[3], D("0.00"), None)]


def test_measures_by_each_dimension_and_by_combinations(db, tmp_path):
    out = {tuple(r)[:2]: tuple(r)[2:] for r in fact_reports.measures_by_dimension(db, str(tmp_path / "cells")).collect()}
    assert out["total", None] == (D("220.00"), 26, pytest.approx(220 / 26), 4)
    assert out["publisher", "Acme"] == (D("200.00"), 15, pytest.approx(200 / 15), 2) and out["publisher", None][0] == D("20.00")
    assert out["genre", "RPG"][:2] == (D("100.00"), 10) and out["platform", "P3"] == (D("0.00"), 0, None, 1)
    assert out["category", "Non-Indie"][0] == D("120.00") and out["region", "R"][1] == 26 and len(out) == 1 + 4 + 3 + 1 + 4 + 2 + 3 + 2 + 1
    some = fact_reports.measures_by(db, fact_reports.sales_cells(db), ("platform", "country"), {"genre": ("Indie", "RPG", "Action")})
    assert [r[:3] for r in rows(some, "platform", "country")] == [("P1", "C1", D("100.00")), ("P1", "C2", D("60.00")), ("P2", "C1", D("60.00")), ("P3", "C1", D("0.00"))]


def test_every_report_reads_the_stored_fact(spark, db, tmp_path):
    out = fact_reports.clean_fact_reports(db, Warehouse.empty(spark, str(tmp_path / "w"))).collect()
    assert {r.report for r in out} == set(fact_reports.FACT_REPORTS)
    assert [r.cells for r in out if r.report == "executive_kpis"] == [["220.00", "26", "5", "3"]]
    assert ["P1", "160.00", "16", "0.727273"] in [r.cells for r in out if r.report == "platform_revenue_share"]


def test_more_sales_are_dealt_over_more_tasks(spark, db, tmp_path, monkeypatch):
    sales = spark.range(2000).select(
        F.col("id").alias("sale_id"), (F.col("id") % 2 + 1).alias("game_id"), F.lit(1).cast("long").alias("platform_id"), F.lit(1).cast("long").alias("country_id"),
        F.lit(dt.date(2023, 1, 1)).alias("sale_date"), F.lit(1).alias("units_sold"), F.lit(D("1.00")).cast("decimal(14,2)").alias("revenue_usd"),
        F.lit("2023-01-02").cast("timestamp_ntz").alias("loaded_at"))
    for module in (loads, fact_reports):
        monkeypatch.setattr(module, "SALES_PER_TASK", 100)
    monkeypatch.setattr(fact_reports, "FACT_REPORTS", {"executive_sale_rows": reports.executive_sale_rows})
    # so few rows would be merged into one task and need no shuffle
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in (*changed, "spark.sql.shuffle.partitions")}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        fact_reports.clean_fact_reports(db.with_tables(sales=sales), Warehouse.empty(spark, str(tmp_path / "w")))
        assert spark.conf.get("spark.sql.shuffle.partitions") == before["spark.sql.shuffle.partitions"]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for folder in ("_staging/v=00000001/judged", "_reports/executive_sale_rows"):
        sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "w" / folder)).groupBy("_metadata.file_path").count().collect()]
        assert sum(sizes) == 2000 and max(sizes) < 500, folder  # four tasks would hold 500 or more


def test_growth_under_a_date_filter_keeps_the_month_before(spark, db, tmp_path):
    chosen = measures.SalesFilter(date_from=dt.date(2023, 2, 1), date_to=dt.date(2023, 4, 30))
    want = [r for r in rows(measures.revenue_mom_by_month(db), "year", "month_number") if r[0] == 2023 and 2 <= r[1] <= 4]
    assert rows(measures.revenue_mom_by_month(db, chosen), "month_number") == want and want[0][3] == pytest.approx(-80 / 140)
    dashboard.refresh_datasets(db, str(tmp_path / "d"), chosen)
    assert rows(spark.read.parquet(str(tmp_path / "d" / "mom_growth_by_month")), "month_number") == want
    assert spark.read.parquet(str(tmp_path / "d" / "kpi_cards")).first().total_revenue == D("80.00")


def test_matrix_under_a_genre_filter_counts_each_sale_once(db):
    out = {tuple(r)[:2]: r.revenue for r in dashboard.genre_platform_matrix(db, measures.SalesFilter(genres=("Indie", "RPG"))).collect()}
    cells = {(g, p): v for g in ("Indie", "RPG", None) for p, v in (("P1", D("100.00")), ("P3", D("0.00")), (None, D("100.00")))}
    assert out == cells


def test_developer_and_title_slicers(db):
    assert measures.sliced_sales(db, measures.SalesFilter(developers=("Dev",), titles=("Beta",))).count() == 2
    assert measures.sliced_sales(db, measures.SalesFilter(developers=("Other",))).count() == 0


def test_tied_copies_are_settled_whatever_the_order_of_the_feed(spark):
    day, loaded = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2)
    rows = [
        (1, 5, 2, 1, day, 3, None, loaded), (1, 5, 1, 9, day, 7, D("7.00"), loaded), (1, 5, 1, 9, day, 7, None, loaded), (1, 4, 1, 1, day, 1, D("1.00"), loaded + dt.timedelta(days=1)),
        (2, 5, 1, 1, day, 4, D("4.00"), loaded), (2, 5, 1, 1, day, 2, D("9.00"), loaded),
    ]
    for order in (rows, rows[::-1], rows[3:] + rows[:3]):
        feed = spark.createDataFrame(order, schemas.INPUT_SCHEMAS["game_sales"]).repartition(3)
        assert sorted(map(tuple, earliest_copies(feed).collect())) == [rows[2], rows[5]]
        assert sorted(map(tuple, distinct_sales(feed, "platform_id", "units_sold").collect())) == [(1, 1, 7), (2, 1, 2)]
