"""A tiny hand-built star schema whose answers were worked out by hand (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from gamemart import schemas
from gamemart.sources.tables import StarTables

LOADED = dt.datetime(2023, 6, 1, 0, 0, 0)


def edge_tables(spark) -> StarTables:
    s = schemas.INPUT_SCHEMAS
    publishers = spark.createDataFrame([(1, "Acme", None, None), (2, "Bolt", None, None)], s["publishers"])
    developers = spark.createDataFrame([(1, "Dev", None)], s["developers"])
    platforms = spark.createDataFrame(
        [(1, "P1", "C", None, None), (2, "P2", "C", None, None), (3, "P3", "C", None, None)], s["platforms"])
    countries = spark.createDataFrame([(1, "C1", None, "R"), (2, "C2", None, "R")], s["countries"])
    genres = spark.createDataFrame([(1, "Indie"), (2, "RPG"), (3, "Racing"), (4, "Action")], s["genres"])
    created = dt.datetime(2022, 1, 1)
    games = spark.createDataFrame([
        (1, 101, "Alpha", 1, 1, None, D("10.00"), D("95.00"), True, created),
        (2, 102, "Beta", 1, 1, None, D("20.00"), D("80.00"), False, created),
        (3, 103, "Gamma", 2, 1, None, D("0.00"), None, None, created),
        (4, 104, "Delta", None, 1, None, D("5.00"), D("90.00"), False, created),
        (5, 105, "Unsold", 2, 1, None, D("30.00"), D("99.00"), False, created),
    ], s["games"])
    game_genres = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 4), (4, 4), (5, 2)], s["game_genres"])
    sales = spark.createDataFrame([
        (1, 1, 1, 1, dt.date(2023, 1, 10), 10, D("100.00"), LOADED),
        (2, 2, 1, 2, dt.date(2023, 1, 20), 2, D("40.00"), LOADED),
        (3, 2, 2, 1, dt.date(2023, 2, 5), 3, D("60.00"), LOADED),
        (4, 3, 2, 1, dt.date(2023, 2, 6), 7, D("0.00"), LOADED),
        (5, 4, 1, 2, dt.date(2023, 4, 1), 4, D("20.00"), LOADED),
        (6, 1, 3, 1, dt.date(2023, 4, 2), 0, D("0.00"), LOADED),
        # A later re-delivery of sale 3: it must count once.
        (3, 2, 2, 1, dt.date(2023, 2, 5), 3, D("60.00"), LOADED + dt.timedelta(days=3)),
    ], s["game_sales"])
    return StarTables(publishers, developers, genres, platforms, countries, games, game_genres, sales)
