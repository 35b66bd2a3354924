"""Reference SQL (DuckDB dialect) for the dashboard datasets and measures, used to test the Spark plans."""

from __future__ import annotations

from gamemart.functions.calendar import MONTH_NAMES_PT_BR
from gamemart.plans.reports_sql import LINKS, SALES_ONCE

_NAMES = "[" + ", ".join(f"'{n}'" for n in MONTH_NAMES_PT_BR) + "]"
_IN_CALENDAR = "sale_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"

EXECUTIVE_KPIS_SQL = f"""
WITH {SALES_ONCE}
SELECT (SELECT CAST(SUM(revenue_usd) AS DECIMAL(24,2)) FROM s) AS total_revenue,
       (SELECT CAST(SUM(units_sold) AS BIGINT) FROM s) AS total_units,
       (SELECT CAST(COUNT(DISTINCT title) AS BIGINT) FROM games) AS total_games,
       (SELECT CAST(COUNT(DISTINCT name) AS BIGINT) FROM platforms) AS total_platforms
"""

PLATFORM_REVENUE_SHARE_SQL = f"""
WITH {SALES_ONCE},
a AS (SELECT p.name AS platform, CAST(SUM(s.revenue_usd) AS DECIMAL(24,2)) AS revenue,
             CAST(SUM(s.units_sold) AS BIGINT) AS units
      FROM s JOIN platforms p ON p.platform_id = s.platform_id GROUP BY p.name)
SELECT platform, revenue, units,
       CASE WHEN SUM(revenue) OVER () = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS revenue_share
FROM a ORDER BY revenue DESC NULLS LAST
"""

ANNUAL_REVENUE_SQL = f"""
WITH {SALES_ONCE}
SELECT CASE WHEN {_IN_CALENDAR} THEN CAST(year(sale_date) AS INTEGER) END AS year,
       CAST(SUM(revenue_usd) AS DECIMAL(24,2)) AS revenue
FROM s GROUP BY 1 ORDER BY revenue DESC NULLS LAST
"""

REVENUE_BY_YEAR_QUARTER_SQL = f"""
WITH {SALES_ONCE}
SELECT CASE WHEN {_IN_CALENDAR} THEN CAST(year(sale_date) AS INTEGER) END AS year,
       CASE WHEN {_IN_CALENDAR} THEN 'T' || CAST(quarter(sale_date) AS VARCHAR) END AS quarter,
       CAST(SUM(revenue_usd) AS DECIMAL(24,2)) AS revenue
FROM s GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

AVG_SALE_BY_PLATFORM_SQL = f"""
WITH {SALES_ONCE}
SELECT p.name AS platform, AVG(CAST(s.revenue_usd AS DOUBLE)) AS avg_sale
FROM s JOIN platforms p ON p.platform_id = s.platform_id GROUP BY p.name ORDER BY avg_sale DESC NULLS LAST
"""

REVENUE_BY_PUBLISHER_SQL = f"""
WITH {SALES_ONCE},
pg AS (SELECT game_id, SUM(revenue_usd) AS r FROM s GROUP BY game_id)
SELECT pu.name AS publisher, CAST(SUM(pg.r) AS DECIMAL(24,2)) AS revenue
FROM pg LEFT JOIN games g ON g.game_id = pg.game_id LEFT JOIN publishers pu ON pu.publisher_id = g.publisher_id
GROUP BY pu.name ORDER BY revenue DESC NULLS LAST
"""

GAMES_BY_PUBLISHER_SQL = """
SELECT pu.name AS publisher, CAST(COUNT(DISTINCT g.title) AS BIGINT) AS games
FROM games g LEFT JOIN publishers pu ON pu.publisher_id = g.publisher_id
GROUP BY pu.name ORDER BY games DESC
"""

GENRE_PLATFORM_MATRIX_SQL = f"""
WITH {SALES_ONCE}, {LINKS},
pp AS (SELECT p.name AS platform, s.game_id, SUM(s.revenue_usd) AS r
       FROM s JOIN platforms p ON p.platform_id = s.platform_id GROUP BY p.name, s.game_id),
b AS (SELECT ge.name AS genre, pp.platform, pp.r FROM pp JOIN links l ON l.game_id = pp.game_id
      JOIN genres ge ON ge.genre_id = l.genre_id)
SELECT genre, platform, CAST(SUM(r) AS DECIMAL(24,2)) AS revenue FROM b GROUP BY genre, platform
UNION ALL SELECT genre, NULL, CAST(SUM(r) AS DECIMAL(24,2)) FROM b GROUP BY genre
UNION ALL SELECT NULL, platform, CAST(SUM(r) AS DECIMAL(24,2)) FROM pp GROUP BY platform
UNION ALL SELECT NULL, NULL, CAST(SUM(r) AS DECIMAL(24,2)) FROM pp HAVING COUNT(*) > 0
"""

COUNTRY_REVENUE_UNITS_SQL = f"""
WITH {SALES_ONCE}
SELECT c.name AS country, CAST(SUM(s.revenue_usd) AS DECIMAL(24,2)) AS revenue, CAST(SUM(s.units_sold) AS BIGINT) AS units
FROM s JOIN countries c ON c.country_id = s.country_id GROUP BY c.name ORDER BY units DESC
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH {SALES_ONCE},
pg AS (SELECT game_id, SUM(revenue_usd) AS r FROM s GROUP BY game_id),
c AS (SELECT CASE WHEN g.game_id IS NULL THEN NULL WHEN g.is_indie THEN 'Indie' ELSE 'Non-Indie' END AS category, pg.r
      FROM pg LEFT JOIN games g ON g.game_id = pg.game_id),
a AS (SELECT category, CAST(SUM(r) AS DECIMAL(24,2)) AS revenue FROM c GROUP BY category)
SELECT category, revenue,
       CASE WHEN SUM(revenue) OVER () = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS share
FROM a
"""

TOP_TITLES_SQL = f"""
WITH {SALES_ONCE},
pg AS (SELECT game_id, SUM(revenue_usd) AS r, SUM(units_sold) AS u FROM s GROUP BY game_id),
j AS (SELECT g.title, g.publisher_id, pg.r, pg.u FROM pg JOIN games g ON g.game_id = pg.game_id),
t AS (SELECT title, SUM(r) AS tr FROM j GROUP BY title),
k AS (SELECT title FROM (SELECT title, rank() OVER (ORDER BY tr DESC NULLS LAST) AS rk FROM t) WHERE rk <= 10)
SELECT j.title, pu.name AS publisher, CAST(SUM(j.r) AS DECIMAL(24,2)) AS revenue, CAST(SUM(j.u) AS BIGINT) AS units
FROM j LEFT JOIN publishers pu ON pu.publisher_id = j.publisher_id
WHERE j.title IN (SELECT title FROM k) GROUP BY j.title, pu.name ORDER BY revenue DESC NULLS LAST
"""

MEASURE_ROLLUP_SQL = f"""
WITH {SALES_ONCE},
x AS (SELECT p.name AS platform, CAST(year(s.sale_date) AS INTEGER) AS year, s.game_id, s.units_sold, s.revenue_usd
      FROM s JOIN platforms p ON p.platform_id = s.platform_id)
SELECT CASE GROUPING(platform, year) WHEN 0 THEN 'cell' WHEN 1 THEN 'platform' ELSE 'total' END AS level,
       platform, year, CAST(SUM(revenue_usd) AS DECIMAL(24,2)) AS total_revenue,
       CAST(SUM(units_sold) AS BIGINT) AS total_units,
       CAST(SUM(revenue_usd) AS DOUBLE) / NULLIF(CAST(SUM(units_sold) AS DOUBLE), 0) AS avg_ticket,
       CAST(COUNT(DISTINCT game_id) AS BIGINT) AS distinct_games_sold
FROM x GROUP BY ROLLUP (platform, year)
"""

_MONTHS = f"""
m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)),
r AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, CAST(SUM(revenue_usd) AS DECIMAL(24,2)) AS revenue
      FROM s WHERE {_IN_CALENDAR} GROUP BY 1),
mm AS (SELECT m.month, r.revenue, r2.revenue AS prev FROM m LEFT JOIN r ON r.month = m.month
       LEFT JOIN r r2 ON r2.month = CAST(m.month - INTERVAL 1 MONTH AS DATE))
"""

REVENUE_PREV_MONTH_SQL = f"""
WITH {SALES_ONCE}, {_MONTHS}
SELECT month, revenue, prev AS revenue_prev_month FROM mm ORDER BY month
"""

REVENUE_MOM_BY_MONTH_SQL = f"""
WITH {SALES_ONCE}, {_MONTHS}
SELECT CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_number,
       {_NAMES}[month(month)] AS month_name,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(COALESCE(revenue, 0) - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS revenue_mom
FROM mm ORDER BY 1, 2
"""

GAME_CATEGORY_SQL = """
SELECT game_id, CASE WHEN is_indie THEN 'Indie' ELSE 'Non-Indie' END AS category FROM games
"""

RELEASE_DATE_HIERARCHY_SQL = f"""
WITH src AS (SELECT 'release_date' AS source, release_date AS d FROM games
             UNION ALL SELECT 'created_at', CAST(created_at AS DATE) FROM games),
b AS (SELECT source, min(d) AS lo, max(d) AS hi FROM src GROUP BY source HAVING min(d) IS NOT NULL),
days AS (SELECT source, CAST(unnest(range(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31) + INTERVAL 1 DAY,
                                         INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT source, date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter_no,
       'Qtr ' || CAST(quarter(date) AS VARCHAR) AS quarter, CAST(month(date) AS INTEGER) AS month_no,
       {_NAMES}[month(date)] AS month_name, CAST(day(date) AS INTEGER) AS day
FROM days
"""

SLICED_SALES_EXAMPLE_SQL = f"""
WITH {SALES_ONCE}
SELECT sale_id, game_id, platform_id, country_id, sale_date, units_sold, revenue_usd FROM s
WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
  AND game_id IN (SELECT gg.game_id FROM game_genres gg JOIN genres ge ON ge.genre_id = gg.genre_id
                  WHERE ge.name IN ('Action', 'Indie') AND gg.game_id IN (SELECT game_id FROM games))
"""
