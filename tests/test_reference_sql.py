"""Integrity, fact validation and planning jobs against their reference SQL on delivered and odd data."""

from __future__ import annotations

import pytest

from gamemart.plans import integrity, integrity_sql, loads, planning, planning_sql
from gamemart.sources.tables import load_star
from tests.conftest import assert_same_rows, duck_for, sf_dir

CASES = [
    ("row_rule_violations", lambda db: integrity.row_rule_violations(db), integrity_sql.ROW_RULE_VIOLATIONS_SQL),
    ("duplicate_key_violations", lambda db: integrity.duplicate_key_violations(db), integrity_sql.DUPLICATE_KEY_VIOLATIONS_SQL),
    ("orphan_foreign_keys", lambda db: integrity.orphan_foreign_keys(db), integrity_sql.ORPHAN_FOREIGN_KEYS_SQL),
    ("integrity_audit", lambda db: integrity.integrity_audit(db), integrity_sql.INTEGRITY_AUDIT_SQL),
    ("dimension_readiness", lambda db: integrity.dimension_readiness(db), integrity_sql.DIMENSION_READINESS_SQL),
    ("sales_totals", lambda db: integrity.sales_totals(db.sales), integrity_sql.SALES_TOTALS_SQL),
    ("sales_quarantine", lambda db: loads.sales_quarantine(db), integrity_sql.SALES_QUARANTINE_SQL),
    ("month_spine", lambda db: planning.month_spine(db.games), planning_sql.MONTH_SPINE_SQL),
    ("demand_factors", lambda db: planning.demand_factors(db.games), planning_sql.DEMAND_FACTORS_SQL),
    ("baseline_demand", lambda db: planning.baseline_demand(db.games), planning_sql.BASELINE_DEMAND_SQL),
    ("normalize_weights", lambda db: planning.normalize_weights(db.platforms, db.countries), planning_sql.NORMALIZE_WEIGHTS_SQL),
    ("plan_vs_actual", lambda db: planning.plan_vs_actual(db), planning_sql.PLAN_VS_ACTUAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, fn, sql):
    base = sf_dir(folder)
    assert_same_rows(fn(load_star(spark, base)), duck_for(base).execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_parsing_matches_reference_sql(spark, folder):
    from gamemart.plans import catalogue, catalogue_sql
    from gamemart.sources.tables import read_table

    base = sf_dir(folder)
    raw = read_table(spark, base, "review_summaries_raw")
    con = duck_for(base)
    assert_same_rows(catalogue.parse_review_summaries(raw), con.execute(catalogue_sql.REVIEW_SUMMARY_PARSE_SQL).fetchall())
    assert_same_rows(catalogue.review_scores(raw), con.execute(catalogue_sql.REVIEW_SCORE_SQL).fetchall())


APP_CASES = [
    ("app_details_parse", lambda c, raw, games: c.parse_app_details(raw), "APP_DETAILS_PARSE_SQL"),
    ("valid_game_records", lambda c, raw, games: c.valid_game_records(raw), "VALID_GAME_RECORDS_SQL"),
    ("earliest_valid_response", lambda c, raw, games: c.earliest_valid_response(raw), "EARLIEST_VALID_RESPONSE_SQL"),
    ("new_apps_only", lambda c, raw, games: c.new_apps_only(c.winning_responses(raw), games).select("appid"),
     "NEW_APPS_ONLY_SQL"),
    ("primary_parties", lambda c, raw, games: c.app_fields(c.winning_responses(raw)).select("appid", "publisher", "developer"),
     "PRIMARY_PARTIES_SQL"),
    ("genre_flags", lambda c, raw, games: c.app_fields(c.winning_responses(raw)).select("appid", "genres", "is_indie"),
     "GENRE_FLAGS_SQL"),
    ("base_price_extract", lambda c, raw, games: c.app_fields(c.winning_responses(raw)).select("appid", "base_price_usd"),
     "BASE_PRICE_EXTRACT_SQL"),
    ("release_date_parse", lambda c, raw, games: c.app_fields(c.winning_responses(raw)).select("appid", "release_date"),
     "RELEASE_DATE_PARSE_SQL"),
    ("payload_quarantine", lambda c, raw, games: c.payload_quarantine(raw), "PAYLOAD_QUARANTINE_SQL"),
    ("ingest_summary", lambda c, raw, games: c.ingest_summary(raw, c.new_apps_only(c.winning_responses(raw), games)),
     "INGEST_SUMMARY_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", APP_CASES, ids=[c[0] for c in APP_CASES])
def test_app_details_match_reference_sql(spark, folder, name, fn, sql):
    from gamemart.plans import catalogue, catalogue_sql
    from gamemart.sources.tables import read_table

    base = sf_dir(folder)
    got = fn(catalogue, read_table(spark, base, "app_details_raw"), read_table(spark, base, "games"))
    assert_same_rows(got, duck_for(base).execute(getattr(catalogue_sql, sql)).fetchall())
