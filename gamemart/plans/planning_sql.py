"""Reference SQL (DuckDB dialect) for the rule-based planning queries, used to test the Spark plans."""

from __future__ import annotations

from gamemart.plans.planning import (
    DEFAULT_PLATFORM_WEIGHTS, FREE_UNITS, LIFECYCLE_FACTORS, LIFECYCLE_LATER, LIFECYCLE_LAUNCH, LIFECYCLE_MISSING,
    PRICE_TIER_UNITS, REVIEW_BELOW, REVIEW_FACTORS, REVIEW_MISSING, SEASONAL_FACTORS, TOP_TIER_UNITS,
)

_SPINE = "range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)"
_MONTHS_SINCE = "((year(month) - year(release_date)) * 12 + (month(month) - month(release_date)))"


def _dec(v: str) -> str:
    return f"CAST({v} AS DECIMAL(3,2))"


_SEASON = ("CASE " + " ".join(f"WHEN month(month) = {m} THEN {_dec(v)}" for m, v in SEASONAL_FACTORS.items())
           + f" ELSE {_dec('1.00')} END")
_REVIEW = (f"CASE WHEN positive_review_pct IS NULL THEN {_dec(REVIEW_MISSING)} "
           + " ".join(f"WHEN positive_review_pct >= {t} THEN {_dec(v)}" for t, v in REVIEW_FACTORS)
           + f" ELSE {_dec(REVIEW_BELOW)} END")
_LIFE = (f"CASE WHEN release_date IS NULL THEN {_dec(LIFECYCLE_MISSING)} WHEN {_MONTHS_SINCE} < 0 THEN {_dec('0.00')} "
         f"WHEN {_MONTHS_SINCE} = 0 THEN {_dec(LIFECYCLE_LAUNCH)} "
         + " ".join(f"WHEN {_MONTHS_SINCE} <= {n} THEN {_dec(v)}" for n, v in LIFECYCLE_FACTORS)
         + f" ELSE {_dec(LIFECYCLE_LATER)} END")
_UNITS = (f"CAST(CASE WHEN base_price_usd IS NULL OR base_price_usd <= 0 THEN {FREE_UNITS} "
          + " ".join(f"WHEN base_price_usd < {p} THEN {u}" for p, u in PRICE_TIER_UNITS)
          + f" ELSE {TOP_TIER_UNITS} END AS INTEGER)")

MONTH_SPINE_SQL = f"SELECT g.game_id, CAST(t.m AS DATE) AS month FROM games g, {_SPINE}"

DEMAND_FACTORS_SQL = f"""
WITH x AS (SELECT g.game_id, CAST(t.m AS DATE) AS month, g.release_date, g.base_price_usd, g.positive_review_pct
           FROM games g, {_SPINE})
SELECT game_id, month, {_SEASON} AS seasonal_factor, {_REVIEW} AS review_factor, {_LIFE} AS lifecycle_factor,
       {_UNITS} AS base_units FROM x
"""

BASELINE_DEMAND_SQL = f"""
WITH f AS ({DEMAND_FACTORS_SQL}),
u AS (SELECT game_id, month,
             CAST(floor(CAST(base_units AS DECIMAL(10,0)) * lifecycle_factor * review_factor * seasonal_factor) AS BIGINT)
             AS units FROM f)
SELECT game_id, month, units FROM u WHERE units > 0
"""

_WEIGHTS = " UNION ALL ".join(f"SELECT {k} AS id, CAST({v} AS DOUBLE) AS w" for k, v in DEFAULT_PLATFORM_WEIGHTS.items())

NORMALIZE_WEIGHTS_SQL = f"""
WITH pw AS ({_WEIGHTS}),
p AS (SELECT p.platform_id AS id, coalesce(pw.w, 1.0 / (SELECT COUNT(*) FROM platforms)) AS w
      FROM platforms p LEFT JOIN pw ON pw.id = p.platform_id),
c AS (SELECT country_id AS id, 1.0 / (SELECT COUNT(*) FROM countries) AS w FROM countries)
SELECT 'platform' AS dimension, id AS member_id, w / SUM(w) OVER () AS share FROM p
UNION ALL SELECT 'country', id, w / SUM(w) OVER () FROM c
"""

PLAN_VS_ACTUAL_SQL = f"""
WITH b AS ({BASELINE_DEMAND_SQL}),
s AS (SELECT * FROM game_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at,
        revenue_usd IS NOT NULL, game_id, platform_id, country_id, sale_date, units_sold, revenue_usd) = 1),
a AS (SELECT game_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(SUM(units_sold) AS BIGINT) AS actual
      FROM s WHERE sale_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
        AND game_id IN (SELECT game_id FROM games) GROUP BY 1, 2)
SELECT coalesce(b.game_id, a.game_id) AS game_id, coalesce(b.month, a.month) AS month,
       CAST(coalesce(b.units, 0) AS BIGINT) AS planned_units, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual_units,
       CAST(coalesce(a.actual, 0) - coalesce(b.units, 0) AS BIGINT) AS gap
FROM b FULL OUTER JOIN a ON a.game_id = b.game_id AND a.month = b.month
"""
