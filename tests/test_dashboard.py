"""Dashboard datasets and measures against their reference SQL, plus filter behaviour."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from gamemart.plans import dashboard, dashboard_sql, measures
from gamemart.sources.tables import load_star
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (dashboard.executive_kpis, dashboard_sql.EXECUTIVE_KPIS_SQL, False),
    (dashboard.platform_revenue_share, dashboard_sql.PLATFORM_REVENUE_SHARE_SQL, False),
    (dashboard.annual_revenue, dashboard_sql.ANNUAL_REVENUE_SQL, False),
    (dashboard.revenue_by_year_quarter, dashboard_sql.REVENUE_BY_YEAR_QUARTER_SQL, True),
    (dashboard.avg_sale_by_platform, dashboard_sql.AVG_SALE_BY_PLATFORM_SQL, False),
    (dashboard.revenue_by_publisher, dashboard_sql.REVENUE_BY_PUBLISHER_SQL, False),
    (dashboard.games_by_publisher, dashboard_sql.GAMES_BY_PUBLISHER_SQL, False),
    (dashboard.genre_platform_matrix, dashboard_sql.GENRE_PLATFORM_MATRIX_SQL, False),
    (dashboard.country_revenue_units, dashboard_sql.COUNTRY_REVENUE_UNITS_SQL, False),
    (dashboard.revenue_by_category, dashboard_sql.REVENUE_BY_CATEGORY_SQL, False),
    (dashboard.top_titles, dashboard_sql.TOP_TITLES_SQL, False),
    (measures.measure_rollup, dashboard_sql.MEASURE_ROLLUP_SQL, False),
    (measures.revenue_prev_month, dashboard_sql.REVENUE_PREV_MONTH_SQL, True),
    (measures.revenue_mom_by_month, dashboard_sql.REVENUE_MOM_BY_MONTH_SQL, True),
    (lambda db: measures.game_category(db.games), dashboard_sql.GAME_CATEGORY_SQL, False),
    (lambda db: measures.release_date_hierarchy(db.games), dashboard_sql.RELEASE_DATE_HIERARCHY_SQL, False),
]
IDS = ["executive_kpis", "platform_revenue_share", "annual_revenue", "revenue_by_year_quarter",
       "avg_sale_by_platform", "revenue_by_publisher", "games_by_publisher", "genre_platform_matrix",
       "country_revenue_units", "revenue_by_category", "top_titles", "measure_rollup", "revenue_prev_month",
       "revenue_mom_by_month", "game_category", "release_date_hierarchy"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=IDS)
def test_dataset_matches_sql(spark, folder, fn, sql, ordered):
    base = sf_dir(folder)
    assert_same_rows(fn(load_star(spark, base)), duck_for(base).execute(sql).fetchall(), ordered=ordered)


def test_sliced_sales_example(spark):
    base = sf_dir("sf0.01")
    got = measures.sliced_sales(load_star(spark, base), measures.EXAMPLE_SLICE)
    assert_same_rows(got, duck_for(base).execute(dashboard_sql.SLICED_SALES_EXAMPLE_SQL).fetchall())


def test_filters_reach_sales_but_not_catalogue_counts(spark):
    db = load_star(spark, sf_dir("sf0.01"))
    f = measures.SalesFilter(platforms=("Vapor Store",), date_from=dt.date(2024, 1, 1), date_to=dt.date(2024, 3, 31))
    sliced = measures.sliced_sales(db, f)
    assert sliced.where((F.col("sale_date") < "2024-01-01") | (F.col("sale_date") > "2024-03-31")).count() == 0
    assert sliced.select("platform_id").distinct().collect() == [(1,)]
    assert sliced.count() == sliced.select("sale_id").distinct().count()
    full = dashboard.games_by_publisher(db).collect()
    assert dashboard.games_by_publisher(db, f).collect() == full
    kpi = dashboard.executive_kpis(db, f).first()
    assert kpi.total_games == dashboard.executive_kpis(db).first().total_games


def test_genre_filter_keeps_each_sale_once(spark):
    db = load_star(spark, sf_dir("sf0.01"))
    f = measures.SalesFilter(genres=("Action", "Adventure", "RPG", "Indie"))
    sliced = measures.sliced_sales(db, f)
    assert sliced.count() == sliced.select("sale_id").distinct().count()


def test_refresh_writes_every_dataset_and_genre_view_ignores_filters(spark, tmp_path):
    from tests.edge import edge_tables
    db = edge_tables(spark)
    f = measures.SalesFilter(platforms=("P2",))
    counts = {r.dataset: r.row_count for r in dashboard.refresh_datasets(db, str(tmp_path / "d"), f).collect()}
    assert set(counts) == set(dashboard.DATASETS)
    genre = {r.genre: r.revenue_usd for r in spark.read.parquet(str(tmp_path / "d" / "revenue_by_genre")).collect()}
    assert genre["Action"] == D("120.00")
    kpi = spark.read.parquet(str(tmp_path / "d" / "kpi_cards")).first()
    assert kpi.total_revenue == D("60.00") and kpi.total_games == 5
