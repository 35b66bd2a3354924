"""Reference SQL (DuckDB dialect) for the integrity checks and fact validation, built from the same
rule tables as the Spark jobs and used to test them."""

from __future__ import annotations

from gamemart.plans.integrity import (
    FIRST_COLUMN, FOREIGN_KEYS, MAX_LENGTH, NON_NEGATIVE, NOT_NULL, RANGES, TABLES, UNIQUE_KEYS,
)


def _row_id(table: str) -> str:
    if table == "game_genres":
        return "CAST(game_id AS VARCHAR) || ',' || CAST(genre_id AS VARCHAR)"
    return f"CAST({FIRST_COLUMN[table]} AS VARCHAR)"


def _row_rules() -> str:
    parts = []
    for t in TABLES:
        rules = [("not_null", c, f"{c} IS NULL") for c in NOT_NULL.get(t, [])]
        rules += [("non_negative", c, f"{c} < 0") for c in NON_NEGATIVE.get(t, [])]
        rules += [("max_length", c, f"length({c}) > {n}") for c, n in MAX_LENGTH.get(t, {}).items()]
        rules += [("range", c, f"({c} < {lo} OR {c} > {hi})") for c, (lo, hi) in RANGES.get(t, {}).items()]
        for rule, col, cond in rules:
            parts.append(f"SELECT '{t}' AS table_name, '{rule}' AS rule, '{col}' AS column_name, "
                         f"{_row_id(t)} AS row_id FROM {t} WHERE coalesce({cond}, false)")
    return "\nUNION ALL ".join(parts)


def _duplicates() -> str:
    parts = []
    for t, key in UNIQUE_KEYS:
        present = " AND ".join(f"{c} IS NOT NULL" for c in key)
        value = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
        parts.append(f"SELECT '{t}' AS table_name, '{','.join(key)}' AS key_columns, {value} AS key_value, "
                     f"CAST(COUNT(*) AS BIGINT) AS occurrences FROM {t} WHERE {present} "
                     f"GROUP BY {', '.join(key)} HAVING COUNT(*) > 1")
    return "\nUNION ALL ".join(parts)


def _orphans() -> str:
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        pk = FIRST_COLUMN[parent]
        parts.append(f"SELECT '{child}' AS table_name, '{col}' AS column_name, {_row_id(child)} AS row_id, "
                     f"CAST({col} AS BIGINT) AS missing_id FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})")
    return "\nUNION ALL ".join(parts)


ROW_RULE_VIOLATIONS_SQL = _row_rules()
DUPLICATE_KEY_VIOLATIONS_SQL = _duplicates()
ORPHAN_FOREIGN_KEYS_SQL = _orphans()

INTEGRITY_AUDIT_SQL = f"""
SELECT table_name, rule, column_name AS columns, CAST(COUNT(*) AS BIGINT) AS violations
FROM ({ROW_RULE_VIOLATIONS_SQL}) GROUP BY 1, 2, 3
UNION ALL
SELECT table_name, 'duplicate', key_columns, CAST(COUNT(*) AS BIGINT) FROM ({DUPLICATE_KEY_VIOLATIONS_SQL}) GROUP BY 1, 3
UNION ALL
SELECT table_name, 'orphan', column_name, CAST(COUNT(*) AS BIGINT) FROM ({ORPHAN_FOREIGN_KEYS_SQL}) GROUP BY 1, 3
"""

DIMENSION_READINESS_SQL = """
SELECT 'games' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, COUNT(*) > 0 AS ready FROM games
UNION ALL SELECT 'platforms', CAST(COUNT(*) AS BIGINT), COUNT(*) > 0 FROM platforms
UNION ALL SELECT 'countries', CAST(COUNT(*) AS BIGINT), COUNT(*) > 0 FROM countries
"""

FIRST_COPIES = (
    "f AS (SELECT * FROM game_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_at NULLS FIRST, "
    "game_id NULLS FIRST, platform_id NULLS FIRST, country_id NULLS FIRST, sale_date NULLS FIRST, units_sold NULLS FIRST, revenue_usd NULLS FIRST) = 1)"
)

SALES_TOTALS_SQL = f"""
WITH {FIRST_COPIES}
SELECT CAST(COUNT(*) AS BIGINT) AS row_count, CAST(SUM(units_sold) AS BIGINT) AS total_units,
       CAST(SUM(revenue_usd) AS DECIMAL(24,2)) AS total_revenue FROM f
"""

SALES_QUARANTINE_SQL = f"""
WITH {FIRST_COPIES},
r AS (SELECT sale_id, CASE
        WHEN NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = f.game_id) THEN 'unknown_game'
        WHEN NOT EXISTS (SELECT 1 FROM platforms p WHERE p.platform_id = f.platform_id) THEN 'unknown_platform'
        WHEN NOT EXISTS (SELECT 1 FROM countries c WHERE c.country_id = f.country_id) THEN 'unknown_country'
        WHEN units_sold < 0 THEN 'negative_units'
        WHEN revenue_usd IS NULL THEN 'missing_revenue'
        WHEN revenue_usd < 0 THEN 'negative_revenue' END AS reason FROM f)
SELECT sale_id, reason FROM r WHERE reason IS NOT NULL
"""

SALES_FACT_RELOAD_SQL = f"""
WITH {FIRST_COPIES}
SELECT CAST(COUNT(*) AS BIGINT) AS row_count, CAST(SUM(units_sold) AS BIGINT) AS total_units,
       CAST(SUM(revenue_usd) AS DECIMAL(24,2)) AS total_revenue
FROM f WHERE game_id IN (SELECT game_id FROM games) AND platform_id IN (SELECT platform_id FROM platforms)
  AND country_id IN (SELECT country_id FROM countries) AND units_sold >= 0 AND revenue_usd >= 0
"""
