"""The catalogue from A to Z, in the order that readers of a language expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.functions.text import strip_unicode
from gamemart.operators.ranking import with_position
from gamemart.sources.tables import StarTables, load_star

PORTUGUESE = "pt"  # Brazil has no rules of its own


def catalogue_index(db: StarTables, language: str = PORTUGUESE) -> DataFrame:
    """Every game with its position by title and its genres, both in the order of `language`, a Spark collation.

    Letters decide first, then accents, then case. Titles that are equal in this order go by `game_id`, genre
    names by code point. `genres` is NULL for games without known genres.
    """
    plain = lambda c: F.collate(c, "UTF8_BINARY")
    links = db.game_genres.join(F.broadcast(db.genres) if db.genres.count() <= 10_000 else db.genres, "genre_id").select("game_id", "name").distinct()
    # the collated name comes first, so it decides
    names = F.array_sort(F.collect_list(F.struct(F.collate("name", language).alias("key"), F.col("name").alias("name"))))
    genres = links.groupBy("game_id").agg(F.array_join(F.transform(names, lambda g: g["name"]), ", ").alias("genres"))
    titles = db.games.select("game_id", strip_unicode(F.col("title")).alias("title")).withColumn("_key", F.collate("title", language))
    placed = with_position(titles, ["_key", "game_id"])
    return placed.join(genres, "game_id", "left").select("position", "game_id", plain(F.col("title")).alias("title"), "genres")


def run_catalogue_index(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_index(load_star(spark, base))
