"""Reports on the hand-built edge fixture, including the semantic traps of each definition."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from gamemart.plans import dashboard, integrity, measures, reports
from tests.edge import edge_tables


@pytest.fixture(scope="module")
def db(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_totals(db):
    assert rows(integrity.sales_totals(db.sales)) == [(6, 26, D("220.00"))]


def test_platform_revenue(db):
    assert rows(reports.platform_revenue(db)) == [
        ("P1", 16, D("160.00"), D("10.00")), ("P2", 10, D("60.00"), D("6.00")), ("P3", 0, D("0.00"), None)]


def test_top_publishers_counts_sold_games_only(db):
    assert rows(reports.top_publishers(db)) == [("Acme", 2, 15, D("200.00"), D("100.00")), ("Bolt", 1, 7, D("0.00"), D("0.00"))]


def test_top_genre_per_platform_keeps_ties(db):
    got = sorted(rows(reports.top_genre_per_platform(db)))
    assert got == sorted([("P1", g, D("100.00")) for g in ("Indie", "RPG", "Racing")]
                         + [("P3", g, D("0.00")) for g in ("Indie", "RPG", "Racing")] + [("P2", "Action", D("60.00"))])


def test_country_share(db):
    assert rows(reports.country_revenue_share(db)) == [
        ("C1", "R", 20, D("160.00"), D("72.73")), ("C2", "R", 6, D("60.00"), D("27.27"))]


def test_monthly_growth_uses_previous_month_with_sales(db):
    got = [(r.month.month, r.mom_growth_pct) for r in reports.monthly_growth(db).collect()]
    assert got == [(1, None), (2, D("-57.14")), (4, D("-66.67"))]


def test_calendar_growth_uses_calendar_months(db):
    got = [(r.month_number, r.revenue_mom) for r in measures.revenue_mom_by_month(db).collect() if r.year == 2023][:5]
    assert got[0] == (1, None) and got[2] == (3, -1.0) and got[3] == (4, None) and got[4] == (5, -1.0)
    assert abs(got[1][1] - (-0.5714285714)) < 1e-9


def test_average_ticket_order_nulls_first(db):
    assert rows(reports.average_ticket(db)) == [
        ("P3", None), ("P1", D("10.00")), ("Overall", D("8.46")), ("P2", D("6.00"))]


def test_top_games_genre_list_and_left_join(db):
    got = [(r.title, r.genres, r.total_revenue) for r in reports.top_games(db).collect()]
    assert got == [("Alpha", "Indie, RPG, Racing", D("100.00")), ("Beta", "Action", D("100.00")), ("Gamma", None, D("0.00"))]


def test_indie_comparison_keeps_null_flag_apart(db):
    assert sorted(rows(reports.indie_comparison(db)), key=str) == sorted([
        ("Non-Indie", 2, 9, D("120.00"), D("83.3"), D("60.00")),
        ("Indie", 1, 10, D("100.00"), D("95.0"), D("100.00")),
        ("Non-Indie", 1, 7, D("0.00"), None, D("0.00"))], key=str)


def test_underrated_ranks_before_filtering(db):
    assert rows(reports.underrated_games(db)) == [("Delta", D("90.00"), D("20.00"), D("0.00")), ("Alpha", D("95.00"), D("100.00"), D("0.50"))]


def test_genre_revenue_fans_out_but_matrix_total_does_not(db):
    assert dict(rows(reports.genre_revenue(db).select("genre", "revenue_usd"))) == {
        "Action": D("120.00"), "Indie": D("100.00"), "RPG": D("100.00"), "Racing": D("100.00")}
    matrix = {(r.genre, r.platform): r.revenue for r in dashboard.genre_platform_matrix(db).collect()}
    assert matrix[(None, None)] == D("220.00")


def test_avg_sale_and_games_by_publisher(db):
    got = {r.platform: r.avg_sale for r in dashboard.avg_sale_by_platform(db).collect()}
    assert abs(got["P1"] - 53.3333333333) < 1e-9 and got["P2"] == 30.0 and got["P3"] == 0.0
    assert sorted(rows(dashboard.games_by_publisher(db)), key=str) == sorted([("Acme", 2), ("Bolt", 2), (None, 1)], key=str)


def test_executive_rows_drop_games_without_publisher(db):
    got = reports.executive_sale_rows(db).collect()
    assert len(got) == 5 and all(r.publisher is not None for r in got)
