"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the Spark plans.

Tables are expected as views under their delivered names (`game_sales`, `games`, ...). DuckDB
turns decimal division into floating point, so ratios are rounded here in exact integer
arithmetic: for x * 10^p = A / B the rounded value is sign(A*B) * floor((2|A| + |B|) / (2|B|)).
"""

from __future__ import annotations


def half_up(a: str, b: str, places: int, dtype: str = "DECIMAL(18,2)") -> str:
    """SQL for the ratio x with x * 10^places = a / b, integers, rounded half away from zero."""
    unit = {0: "1", 1: "0.1", 2: "0.01"}[places]
    q = f"(sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    return (
        f"CAST(CASE WHEN ({b}) = 0 THEN NULL ELSE "
        f"CAST({q} AS DECIMAL(30,0)) * CAST({unit} AS DECIMAL(3,{places})) END AS {dtype})"
    )


def cents(expr: str) -> str:
    """A 2-place decimal as an exact integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


SALES_ONCE = (
    "s AS (SELECT sale_id, game_id, platform_id, country_id, sale_date, units_sold, revenue_usd FROM game_sales "
    "QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY " + "loaded_at, revenue_usd IS NOT NULL, "
    "game_id NULLS FIRST, platform_id NULLS FIRST, country_id NULLS FIRST, sale_date NULLS FIRST, "
    "units_sold NULLS FIRST, revenue_usd NULLS FIRST) = 1)"
)
LINKS = (
    "links AS (SELECT DISTINCT gg.game_id, gg.genre_id FROM game_genres gg "
    "WHERE gg.game_id IN (SELECT game_id FROM games))"
)
PER_GAME = (
    "pg AS (SELECT game_id, SUM(units_sold) AS u, SUM(revenue_usd) AS r, COUNT(*) AS n FROM s GROUP BY game_id)"
)

PLATFORM_REVENUE_SQL = f"""
WITH {SALES_ONCE},
a AS (SELECT p.name AS platform, CAST(SUM(s.units_sold) AS BIGINT) AS total_units,
             CAST(SUM(s.revenue_usd) AS DECIMAL(24,2)) AS total_revenue
      FROM s JOIN platforms p ON p.platform_id = s.platform_id GROUP BY p.name)
SELECT platform, total_units, total_revenue,
       {half_up(cents('total_revenue'), 'total_units', 2)} AS avg_price_per_unit
FROM a ORDER BY total_revenue DESC NULLS LAST
"""

TOP_PUBLISHERS_SQL = f"""
WITH {SALES_ONCE}, {PER_GAME},
a AS (SELECT pu.name AS publisher, CAST(COUNT(DISTINCT pg.game_id) AS BIGINT) AS games_published,
             CAST(SUM(pg.u) AS BIGINT) AS total_units, CAST(SUM(pg.r) AS DECIMAL(24,2)) AS total_revenue
      FROM pg JOIN games g ON g.game_id = pg.game_id JOIN publishers pu ON pu.publisher_id = g.publisher_id
      GROUP BY pu.name)
SELECT publisher, games_published, total_units, total_revenue,
       {half_up(cents('total_revenue'), 'games_published', 2)} AS avg_revenue_per_game
FROM a ORDER BY total_revenue DESC NULLS LAST, publisher ASC LIMIT 20
"""

TOP_GENRE_PER_PLATFORM_SQL = f"""
WITH {SALES_ONCE}, {LINKS},
cells AS (SELECT p.name AS platform, ge.name AS genre, CAST(SUM(s.revenue_usd) AS DECIMAL(24,2)) AS revenue
          FROM s JOIN links l ON l.game_id = s.game_id JOIN genres ge ON ge.genre_id = l.genre_id
          JOIN platforms p ON p.platform_id = s.platform_id
          GROUP BY p.name, ge.name HAVING SUM(s.revenue_usd) IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY platform ORDER BY revenue DESC) AS rk FROM cells)
SELECT platform, genre, revenue FROM r WHERE rk = 1 ORDER BY revenue DESC
"""

COUNTRY_REVENUE_SHARE_SQL = f"""
WITH {SALES_ONCE},
a AS (SELECT c.name AS country, c.region, CAST(SUM(s.units_sold) AS BIGINT) AS total_units,
             CAST(SUM(s.revenue_usd) AS DECIMAL(24,2)) AS total_revenue
      FROM s JOIN countries c ON c.country_id = s.country_id GROUP BY c.name, c.region),
t AS (SELECT *, SUM(total_revenue) OVER () AS grand FROM a)
SELECT country, region, total_units, total_revenue,
       {half_up(cents('total_revenue') + ' * 10000', cents('grand'), 2, 'DECIMAL(7,2)')} AS pct_of_total_revenue
FROM t ORDER BY total_revenue DESC NULLS LAST
"""

QUARTERLY_REVENUE_SQL = f"""
WITH {SALES_ONCE}
SELECT CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter_start,
       CAST(year(date_trunc('quarter', sale_date)) AS INTEGER) AS year,
       CAST(quarter(date_trunc('quarter', sale_date)) AS INTEGER) AS quarter,
       CAST(SUM(units_sold) AS BIGINT) AS total_units, CAST(SUM(revenue_usd) AS DECIMAL(24,2)) AS total_revenue
FROM s GROUP BY 1, 2, 3 ORDER BY 1
"""

MONTHLY_GROWTH_SQL = f"""
WITH {SALES_ONCE},
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
             CAST(SUM(revenue_usd) AS DECIMAL(24,2)) AS revenue FROM s GROUP BY 1),
w AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, revenue, CAST(prev AS DECIMAL(24,2)) AS prev_month_revenue,
       {half_up(cents('revenue - prev') + ' * 10000', cents('prev'), 2)} AS mom_growth_pct
FROM w ORDER BY month
"""

AVERAGE_TICKET_SQL = f"""
WITH {SALES_ONCE},
a AS (SELECT platform_id, SUM(units_sold) AS u, SUM(revenue_usd) AS r FROM s GROUP BY platform_id),
o AS (SELECT 'Overall' AS scope, SUM(u) AS u, SUM(r) AS r FROM a),
pp AS (SELECT p.name AS scope, SUM(a.u) AS u, SUM(a.r) AS r FROM a JOIN platforms p ON p.platform_id = a.platform_id
       GROUP BY p.name),
b AS (SELECT * FROM o UNION ALL SELECT * FROM pp)
SELECT scope, {half_up(cents('r'), 'u', 2)} AS avg_ticket FROM b ORDER BY avg_ticket DESC NULLS FIRST
"""

TOP_GAMES_SQL = f"""
WITH {SALES_ONCE}, {PER_GAME}, {LINKS},
gl AS (SELECT l.game_id, array_to_string(list_sort(list_distinct(list(ge.name))), ', ') AS genres
       FROM links l JOIN genres ge ON ge.genre_id = l.genre_id GROUP BY l.game_id),
rows AS (SELECT g.title, pu.name AS publisher, gl.genres, g.base_price_usd, g.positive_review_pct, pg.u, pg.r
         FROM pg JOIN games g ON g.game_id = pg.game_id JOIN publishers pu ON pu.publisher_id = g.publisher_id
         LEFT JOIN gl ON gl.game_id = pg.game_id)
SELECT title, publisher, genres, base_price_usd, positive_review_pct,
       CAST(SUM(u) AS BIGINT) AS total_units, CAST(SUM(r) AS DECIMAL(24,2)) AS total_revenue
FROM rows GROUP BY title, publisher, genres, base_price_usd, positive_review_pct
ORDER BY total_revenue DESC NULLS LAST, title ASC NULLS FIRST, publisher ASC NULLS FIRST, genres ASC NULLS FIRST,
         base_price_usd ASC NULLS FIRST, positive_review_pct ASC NULLS FIRST
LIMIT 10
"""

INDIE_COMPARISON_SQL = f"""
WITH {SALES_ONCE}, {PER_GAME},
j AS (SELECT g.is_indie, g.positive_review_pct AS pct, pg.* FROM pg JOIN games g ON g.game_id = pg.game_id),
a AS (SELECT is_indie, COUNT(*) AS games_count, SUM(u) AS total_units, SUM(r) AS total_revenue,
             SUM({cents('pct')} * n) AS wsum, SUM(CASE WHEN pct IS NOT NULL THEN n END) AS wn
      FROM j GROUP BY is_indie)
SELECT CASE WHEN is_indie THEN 'Indie' ELSE 'Non-Indie' END AS category,
       CAST(games_count AS BIGINT) AS games_count, CAST(total_units AS BIGINT) AS total_units,
       CAST(total_revenue AS DECIMAL(24,2)) AS total_revenue,
       {half_up('wsum', '10 * wn', 1, 'DECIMAL(6,1)')} AS avg_review_score,
       {half_up(cents('total_revenue'), 'games_count', 2)} AS avg_revenue_per_game
FROM a ORDER BY total_revenue DESC NULLS LAST
"""

UNDERRATED_GAMES_SQL = f"""
WITH {SALES_ONCE}, {PER_GAME},
rv AS (SELECT g.game_id, g.title, g.positive_review_pct, CAST(pg.r AS DECIMAL(24,2)) AS total_revenue
       FROM pg JOIN games g ON g.game_id = pg.game_id WHERE g.positive_review_pct IS NOT NULL),
rk AS (SELECT *, rank() OVER (ORDER BY total_revenue ASC NULLS LAST) AS rnk, count(*) OVER () AS cnt FROM rv)
SELECT title, positive_review_pct, total_revenue,
       CASE WHEN cnt <= 1 THEN CAST(0 AS DECIMAL(3,2))
            ELSE {half_up('100 * (rnk - 1)', 'cnt - 1', 2, 'DECIMAL(3,2)')} END AS revenue_percentile
FROM rk WHERE positive_review_pct >= 90
ORDER BY revenue_percentile, total_revenue ASC NULLS LAST, game_id LIMIT 10
"""

EXECUTIVE_SALE_ROWS_SQL = f"""
WITH {SALES_ONCE}
SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS month, p.name AS platform, c.name AS country,
       g.title AS game_title, pu.name AS publisher, g.is_indie, g.positive_review_pct, s.units_sold, s.revenue_usd
FROM s JOIN platforms p ON p.platform_id = s.platform_id JOIN countries c ON c.country_id = s.country_id
JOIN games g ON g.game_id = s.game_id JOIN publishers pu ON pu.publisher_id = g.publisher_id
"""

PLATFORM_QUARTER_PERFORMANCE_SQL = f"""
WITH {SALES_ONCE}
SELECT p.name AS platform, CAST(date_trunc('quarter', s.sale_date) AS DATE) AS quarter,
       CAST(SUM(s.units_sold) AS BIGINT) AS units_sold, CAST(SUM(s.revenue_usd) AS DECIMAL(24,2)) AS revenue,
       CAST(COUNT(DISTINCT s.game_id) AS BIGINT) AS distinct_games_sold
FROM s JOIN platforms p ON p.platform_id = s.platform_id GROUP BY 1, 2
"""

GENRE_REVENUE_SQL = f"""
WITH {SALES_ONCE}, {PER_GAME}, {LINKS}
SELECT ge.name AS genre, CAST(SUM(pg.r) AS DECIMAL(24,2)) AS revenue_usd, CAST(SUM(pg.u) AS BIGINT) AS units_sold
FROM pg JOIN links l ON l.game_id = pg.game_id JOIN genres ge ON ge.genre_id = l.genre_id
GROUP BY ge.name ORDER BY revenue_usd DESC NULLS LAST
"""

PUBLISHER_QUARTER_SHARE_SQL = f"""
WITH {SALES_ONCE},
pg AS (SELECT game_id, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter, SUM(revenue_usd) AS r
       FROM s GROUP BY 1, 2),
a AS (SELECT pg.quarter, pu.name AS publisher, CAST(SUM(pg.r) AS DECIMAL(24,2)) AS revenue
      FROM pg JOIN games g ON g.game_id = pg.game_id JOIN publishers pu ON pu.publisher_id = g.publisher_id
      GROUP BY 1, 2)
SELECT quarter, publisher, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY quarter) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY quarter) AS DOUBLE) END AS revenue_share,
       CAST(rank() OVER (PARTITION BY quarter ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS quarter_rank
FROM a
"""
