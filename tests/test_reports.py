"""Reports and views against their reference SQL on delivered data, plus hand-checked edge cases."""

from __future__ import annotations

import pytest

from gamemart.plans import reports, reports_sql
from gamemart.sources.tables import load_star
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    (reports.platform_revenue, reports_sql.PLATFORM_REVENUE_SQL, False),
    (reports.top_publishers, reports_sql.TOP_PUBLISHERS_SQL, True),
    (reports.top_genre_per_platform, reports_sql.TOP_GENRE_PER_PLATFORM_SQL, False),
    (reports.country_revenue_share, reports_sql.COUNTRY_REVENUE_SHARE_SQL, False),
    (reports.quarterly_revenue, reports_sql.QUARTERLY_REVENUE_SQL, True),
    (reports.monthly_growth, reports_sql.MONTHLY_GROWTH_SQL, True),
    (reports.average_ticket, reports_sql.AVERAGE_TICKET_SQL, False),
    (reports.top_games, reports_sql.TOP_GAMES_SQL, True),
    (reports.indie_comparison, reports_sql.INDIE_COMPARISON_SQL, False),
    (reports.underrated_games, reports_sql.UNDERRATED_GAMES_SQL, True),
    (reports.executive_sale_rows, reports_sql.EXECUTIVE_SALE_ROWS_SQL, False),
    (reports.platform_quarter_performance, reports_sql.PLATFORM_QUARTER_PERFORMANCE_SQL, False),
    (reports.genre_revenue, reports_sql.GENRE_REVENUE_SQL, False),
    (reports.publisher_quarter_share, reports_sql.PUBLISHER_QUARTER_SHARE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, fn, sql, ordered):
    base = sf_dir(folder)
    got = fn(load_star(spark, base))
    want = duck_for(base).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)
