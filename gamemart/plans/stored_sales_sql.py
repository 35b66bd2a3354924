"""Reference SQL (DuckDB dialect) for jobs over accepted sales, used to test the Spark plans."""

from __future__ import annotations

from gamemart.plans.integrity_sql import FIRST_COPIES

JUDGED = f"""{FIRST_COPIES},
judged AS (SELECT *, coalesce(game_id IN (SELECT game_id FROM games) AND platform_id IN (SELECT platform_id FROM platforms)
    AND country_id IN (SELECT country_id FROM countries) AND units_sold >= 0 AND revenue_usd >= 0, false) AS good FROM f)"""

SALES_INCREMENTAL_LOAD_SQL = f"""
WITH {JUDGED},
n AS (SELECT CAST(loaded_at AS DATE) AS d, count(*) AS delivered FROM game_sales GROUP BY 1),
s AS (SELECT CAST(loaded_at AS DATE) AS d, count(*) FILTER (good) AS accepted, count(*) FILTER (NOT good) AS rejected,
             sum(units_sold) FILTER (good) AS units, sum(revenue_usd) FILTER (good) AS revenue FROM judged GROUP BY 1)
SELECT d AS delivery_date, delivered AS delivered_rows, delivered - coalesce(accepted, 0) - coalesce(rejected, 0) AS repeated_rows,
       coalesce(accepted, 0) AS accepted_sales, coalesce(rejected, 0) AS rejected_sales, CAST(coalesce(units, 0) AS BIGINT) AS accepted_units,
       CAST(coalesce(revenue, 0) AS DECIMAL(24,2)) AS accepted_revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY d) AS DECIMAL(24,2)) AS total_revenue
FROM n LEFT JOIN s USING (d)
"""

ACTIVE_GAMES_SQL = f"""
WITH {JUDGED},
p AS (SELECT platform_id FROM platforms UNION ALL SELECT NULL),
m AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT DISTINCT platform_id AS sold_on, game_id, CAST(date_trunc('month', sale_date) AS DATE) AS sold FROM judged WHERE good)
SELECT p.platform_id, month, count(DISTINCT game_id) FILTER (sold = month) AS games_in_month,
       count(DISTINCT game_id) FILTER (sold > month - INTERVAL 12 MONTH) AS games_last_12_months, count(DISTINCT game_id) AS games_to_date
FROM p CROSS JOIN m LEFT JOIN s ON sold <= month AND (p.platform_id IS NULL OR p.platform_id = sold_on)
GROUP BY 1, 2
"""


def _level(name: str, source: str, total: str, group: str, key: str, units: str) -> str:
    """Largest remainders: whole parts first, then one unit each by fractional part."""
    return f"""{name}_q AS (SELECT *, CAST({total} AS HUGEINT) * {units} AS share, sum({units}) OVER ({group}) AS everyone FROM {source}),
{name} AS (SELECT *, share // everyone + CASE WHEN row_number() OVER ({group} ORDER BY share % everyone DESC, {key})
    <= {total} - sum(share // everyone) OVER ({group}) THEN 1 ELSE 0 END AS {name}_part FROM {name}_q)"""


SALES_TARGET_SPLIT_SQL = f"""
WITH {JUDGED},
g AS (SELECT platform_id, country_id, game_id, CAST(sum(units_sold) AS BIGINT) AS base_units FROM judged
      WHERE good AND year(sale_date) = 2025 GROUP BY ALL HAVING sum(units_sold) > 0),
c AS (SELECT platform_id, country_id, sum(base_units) AS units FROM g GROUP BY ALL),
p AS (SELECT platform_id, sum(units) AS units FROM c GROUP BY ALL),
{_level('platform', 'p', '10000000', '', 'platform_id', 'units')},
c2 AS (SELECT c.*, platform_part FROM c JOIN platform USING (platform_id)),
{_level('country', 'c2', 'platform_part', 'PARTITION BY platform_id', 'country_id', 'units')},
g2 AS (SELECT g.*, country_part FROM g JOIN country USING (platform_id, country_id)),
{_level('game', 'g2', 'country_part', 'PARTITION BY platform_id, country_id', 'game_id', 'base_units')}
SELECT platform_id, country_id, game_id, base_units, CAST(game_part AS BIGINT) AS target_units FROM game
"""
