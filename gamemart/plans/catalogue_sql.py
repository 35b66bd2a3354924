"""Reference SQL (DuckDB dialect) for landed-payload parsing, validation and derived fields, used to test the Spark plans."""

from __future__ import annotations


def _count(path: str) -> str:
    return f"CAST(coalesce(TRY_CAST(json_extract(body, '{path}') AS BIGINT), 0) AS BIGINT)"


REVIEW_SUMMARY_PARSE_SQL = f"""
SELECT appid, fetched_at,
       {_count('$.query_summary.total_reviews')} AS total_reviews,
       {_count('$.query_summary.total_positive')} AS total_positive
FROM review_summaries_raw
WHERE CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END
"""

# 100 * positive / total to 2 places, halves to even: with n = 10000 * positive, q = n // total and
# r = n - q * total, round up when 2r > total, and on an exact half only when q is odd.
REVIEW_SCORE_SQL = f"""
WITH p AS ({REVIEW_SUMMARY_PARSE_SQL}),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at, total_reviews DESC) = 1),
d AS (SELECT appid, total_reviews AS t, total_positive AS pos,
             CAST(total_positive AS HUGEINT) * 10000 AS n FROM f),
q AS (SELECT appid, t, pos, n // t AS q, n - (n // t) * t AS r FROM d WHERE t > 0)
SELECT d.appid,
       CASE WHEN d.t <= 0 OR d.pos > d.t THEN NULL
            ELSE CAST(CAST(CASE WHEN 2 * q.r > q.t THEN q.q + 1 WHEN 2 * q.r < q.t THEN q.q ELSE q.q + (q.q % 2) END
                           AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END AS positive_review_pct
FROM d LEFT JOIN q ON q.appid = d.appid
"""


# Unicode white space, as stripped from names: tab, line breaks, and every space separator.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_MONTHS = "['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec']"

_LANDED = """
e AS (SELECT appid, fetched_at, body, CAST(body AS JSON) AS b FROM app_details_raw
      WHERE CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END),
x AS (SELECT appid, fetched_at, body, b, json_extract(b, '$."' || CAST(appid AS VARCHAR) || '"') AS entry FROM e)"""

_LIST = "CASE WHEN json_type(entry, '$.data.{k}') = 'ARRAY' THEN json_extract_string(entry, '$.data.{k}[*]') END"

PARSED = _LANDED + f""",
parsed AS (SELECT appid, fetched_at, body,
    json_extract_string(entry, '$.data.type') AS type,
    json_extract_string(entry, '$.data.name') AS name,
    {_LIST.format(k='publishers')} AS publishers,
    {_LIST.format(k='developers')} AS developers,
    CASE WHEN json_type(entry, '$.data.genres') = 'ARRAY' THEN list_transform(
        CAST(json_extract(entry, '$.data.genres') AS JSON[]), lambda g: json_extract_string(g, '$.description')) END AS genres,
    CASE WHEN json_type(entry, '$.data.price_overview.initial') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(entry, '$.data.price_overview.initial') AS BIGINT) END AS price_initial,
    json_extract_string(entry, '$.data.release_date.date') AS release_text
  FROM x WHERE json_type(entry, '$.success') = 'BOOLEAN' AND json_extract_string(entry, '$.success') = 'true'
    AND json_type(entry, '$.data') = 'OBJECT'),
valid AS (SELECT *, regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') AS title FROM parsed
          WHERE type = 'game' AND name IS NOT NULL AND regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') <> ''),
winners AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at, body) = 1)"""

APP_DETAILS_PARSE_SQL = f"""
WITH {PARSED}
SELECT appid, fetched_at, type, name, publishers, developers, genres, price_initial, release_text FROM parsed
"""

VALID_GAME_RECORDS_SQL = f"WITH {PARSED}\nSELECT appid, fetched_at, title AS name FROM valid"

EARLIEST_VALID_RESPONSE_SQL = f"WITH {PARSED}\nSELECT appid, fetched_at, title AS name FROM winners"

NEW_APPS_ONLY_SQL = f"""
WITH {PARSED}
SELECT appid FROM winners WHERE appid NOT IN (SELECT steam_appid FROM games WHERE steam_appid IS NOT NULL)
"""

PRIMARY_PARTIES_SQL = f"""
WITH {PARSED}
SELECT appid, coalesce(publishers[1], 'Unknown') AS publisher, coalesce(developers[1], 'Unknown') AS developer
FROM winners
"""

GENRE_FLAGS_SQL = f"""
WITH {PARSED},
s AS (SELECT appid, list_sort(list_distinct(coalesce(genres, CAST([] AS VARCHAR[])))) AS genres FROM winners)
SELECT appid, genres, list_contains(genres, 'Indie') AS is_indie FROM s
"""

BASE_PRICE_EXTRACT_SQL = f"""
WITH {PARSED}
SELECT appid, coalesce(TRY_CAST(CAST(price_initial AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)),
                       CAST(0 AS DECIMAL(10,2))) AS base_price_usd
FROM winners
"""

_DAY_FIRST = f"^([0-9]{{1,2}}){_WS}+([A-Za-z]{{3}}),{_WS}+([0-9]{{4}})$"
_MONTH_FIRST = f"^([A-Za-z]{{3}}){_WS}+([0-9]{{1,2}}),{_WS}+([0-9]{{4}})$"

RELEASE_DATE_PARSE_SQL = f"""
WITH {PARSED},
p AS (SELECT appid,
        CASE WHEN regexp_matches(release_text, '{_DAY_FIRST}') THEN regexp_extract(release_text, '{_DAY_FIRST}', 1)
             WHEN regexp_matches(release_text, '{_MONTH_FIRST}') THEN regexp_extract(release_text, '{_MONTH_FIRST}', 2) END AS d,
        CASE WHEN regexp_matches(release_text, '{_DAY_FIRST}') THEN regexp_extract(release_text, '{_DAY_FIRST}', 2)
             WHEN regexp_matches(release_text, '{_MONTH_FIRST}') THEN regexp_extract(release_text, '{_MONTH_FIRST}', 1) END AS mon,
        CASE WHEN regexp_matches(release_text, '{_DAY_FIRST}') THEN regexp_extract(release_text, '{_DAY_FIRST}', 3)
             WHEN regexp_matches(release_text, '{_MONTH_FIRST}') THEN regexp_extract(release_text, '{_MONTH_FIRST}', 3) END AS y
      FROM winners)
SELECT appid, CASE WHEN list_position({_MONTHS}, lower(mon)) > 0
                   THEN CAST(try_strptime(y || '-' || CAST(list_position({_MONTHS}, lower(mon)) AS VARCHAR) || '-' || d,
                                          '%Y-%m-%d') AS DATE) END AS release_date
FROM p
"""

PAYLOAD_QUARANTINE_SQL = """
WITH r AS (SELECT appid, fetched_at, body,
                  CASE WHEN json_valid(body) THEN json_type(CAST(body AS JSON)) = 'OBJECT' ELSE false END AS is_obj
           FROM app_details_raw),
x AS (SELECT *, CASE WHEN is_obj THEN json_extract(CAST(body AS JSON), '$."' || CAST(appid AS VARCHAR) || '"') END AS entry,
             CASE WHEN is_obj THEN list_contains(json_keys(CAST(body AS JSON)), CAST(appid AS VARCHAR)) END AS has_key
      FROM r),
c AS (SELECT appid, fetched_at, CASE
        WHEN NOT is_obj THEN 'unparseable'
        WHEN NOT has_key THEN 'wrong_key'
        WHEN NOT coalesce(json_type(entry, '$.success') = 'BOOLEAN' AND json_extract_string(entry, '$.success') = 'true'
                          AND json_type(entry, '$.data') = 'OBJECT', false) THEN 'not_success'
        WHEN json_extract_string(entry, '$.data.type') IS DISTINCT FROM 'game' THEN 'not_game'
        WHEN json_extract_string(entry, '$.data.name') IS NULL
          OR regexp_replace(json_extract_string(entry, '$.data.name'), '^""" + _WS + "+|" + _WS + """+$', '', 'g') = ''
          THEN 'blank_name' END AS reason FROM x)
SELECT appid, fetched_at, reason FROM c WHERE reason IS NOT NULL
"""

INGEST_SUMMARY_SQL = f"""
WITH {PARSED},
n AS (SELECT COUNT(*) AS inserted FROM winners
      WHERE appid NOT IN (SELECT steam_appid FROM games WHERE steam_appid IS NOT NULL))
SELECT CAST(inserted AS BIGINT) AS inserted,
       CAST((SELECT COUNT(DISTINCT appid) FROM app_details_raw) - inserted AS BIGINT) AS skipped FROM n
"""
