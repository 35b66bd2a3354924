"""Declared schemas of the star tables, the raw sales feed and the landed API payloads.

Every read in the library goes through one of these; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


PUBLISHERS = T.StructType([
    _f("publisher_id", LONG, False), _f("name", STR, False), _f("country", STR), _f("founded_year", INT),
])
DEVELOPERS = T.StructType([
    _f("developer_id", LONG, False), _f("name", STR, False), _f("country", STR),
])
GENRES = T.StructType([_f("genre_id", LONG, False), _f("name", STR, False)])
PLATFORMS = T.StructType([
    _f("platform_id", LONG, False), _f("name", STR, False), _f("company", STR),
    _f("launch_year", INT), _f("revenue_cut_pct", T.DecimalType(5, 2)),
])
COUNTRIES = T.StructType([
    _f("country_id", LONG, False), _f("name", STR, False), _f("iso_code", STR), _f("region", STR),
])
GAMES = T.StructType([
    _f("game_id", LONG, False), _f("steam_appid", LONG), _f("title", STR, False),
    _f("publisher_id", LONG), _f("developer_id", LONG), _f("release_date", DATE),
    _f("base_price_usd", T.DecimalType(10, 2)), _f("positive_review_pct", T.DecimalType(5, 2)),
    _f("is_indie", BOOL), _f("created_at", TS),
])
GAME_GENRES = T.StructType([_f("game_id", LONG, False), _f("genre_id", LONG, False)])

# The clean fact: one row per sale.
SALES = T.StructType([
    _f("sale_id", LONG, False), _f("game_id", LONG, False), _f("platform_id", LONG, False),
    _f("country_id", LONG, False), _f("sale_date", DATE, False), _f("units_sold", INT, False),
    _f("revenue_usd", T.DecimalType(14, 2), False),
])
# The raw sales feed as delivered: the fact's columns plus arrival time; copies of a sale may repeat.
GAME_SALES = T.StructType([*(T.StructField(f.name, f.dataType, True) for f in SALES.fields), _f("loaded_at", TS)])

LANDED = T.StructType([_f("appid", LONG), _f("fetched_at", TS), _f("body", STR)])

# Star tables in load order: parents before children.
STAR_ORDER = ("publishers", "developers", "genres", "platforms", "countries", "games", "game_genres", "sales")

STAR_SCHEMAS: dict[str, T.StructType] = {
    "publishers": PUBLISHERS,
    "developers": DEVELOPERS,
    "genres": GENRES,
    "platforms": PLATFORMS,
    "countries": COUNTRIES,
    "games": GAMES,
    "game_genres": GAME_GENRES,
    "sales": SALES,
}

# Schemas used when reading delivered tables; everything nullable, since delivered data is not trusted.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    **{name: T.StructType([T.StructField(f.name, f.dataType, True) for f in s.fields])
       for name, s in STAR_SCHEMAS.items() if name != "sales"},
    "game_sales": GAME_SALES,
    "app_details_raw": LANDED,
    "review_summaries_raw": LANDED,
}

TABLE_COMMENTS: dict[str, str] = {
    "publishers": "Game publishers, one row per exact name",
    "developers": "Game developers, one row per exact name",
    "genres": "Genre dimension, one row per exact name",
    "platforms": "Storefronts that sell games",
    "countries": "Sales markets",
    "games": "Loaded game catalogue, one row per game",
    "game_genres": "Bridge between games and genres",
    "sales": "Sales fact: one row per reported sale of a game on a platform in a country on a date",
}

# Fields read from a landed app-detail body: {"<appid>": {"success": ..., "data": {...}}}.
APP_ENTRY = T.StructType([
    _f("success", BOOL),
    _f("data", T.StructType([
        _f("type", STR),
        _f("name", STR),
        _f("publishers", T.ArrayType(STR)),
        _f("developers", T.ArrayType(STR)),
        _f("genres", T.ArrayType(T.StructType([_f("description", STR)]))),
        _f("price_overview", T.StructType([_f("initial", LONG)])),
        _f("release_date", T.StructType([_f("date", STR)])),
    ])),
])

# Fields read from a landed review-summary body.
REVIEW_BODY = T.StructType([
    _f("query_summary", T.StructType([_f("total_reviews", LONG), _f("total_positive", LONG)])),
])
