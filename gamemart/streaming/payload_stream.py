"""Landed app-detail responses as a stream: each new valid game is loaded once, across restarts.

Every micro-batch is one catalogue load (companies, genres, games and links in one commit)
tagged with the batch's epoch; a replayed epoch is skipped. Within a batch the first valid
response of an app in arrival order wins; in later batches the app is already loaded and is
skipped, so across the stream the first valid response in stream order wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart import schemas
from gamemart.plans import catalogue as cat
from gamemart.plans.loads import ingest_catalogue
from gamemart.session import work_folder
from gamemart.sources.tables import read_table
from gamemart.sources.warehouse import Warehouse
from gamemart.streaming.sales_stream import run_stream


def payload_batch(wh: Warehouse, batch: DataFrame, epoch: int, scores: DataFrame, load_time: dt.datetime) -> None:
    if str(epoch) in wh.info("epoch"):
        return
    winners = cat.winning_responses(batch, order_by=["_arrival"])
    ingest_catalogue(wh, batch, batch, load_time, winners=winners, scores=scores, info={"epoch": str(epoch)})


def loaded_games(wh: Warehouse, known_games: DataFrame) -> DataFrame:
    """Games in the warehouse that were not in `known_games` (by game_id), with names and genres."""
    db = wh.star()
    genre_lists = (
        db.game_genres.join(db.genres.select("genre_id", F.col("name").alias("genre")), "genre_id")
        .groupBy("game_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    )
    games = db.games.join(known_games.select("game_id"), "game_id", "left_anti")
    return (
        games.join(db.publishers.select("publisher_id", F.col("name").alias("publisher")), "publisher_id", "left")
        .join(db.developers.select("developer_id", F.col("name").alias("developer")), "developer_id", "left")
        .join(genre_lists, "game_id", "left")
        .select("steam_appid", "title", "publisher", "developer",
                F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
                "is_indie", "base_price_usd", "release_date", "positive_review_pct")
    )


def stream_payloads(spark: SparkSession, source: str, wh: Warehouse, review_summaries_raw: DataFrame,
                    load_time: dt.datetime, checkpoint: str, max_files: int | None = 1) -> None:
    """Drain the landing folder into the warehouse catalogue; review scores use the whole review table."""
    scores_path = f"{wh.root}/_staging/review_scores"
    cat.review_scores(review_summaries_raw).write.mode("overwrite").parquet(scores_path)
    scores = spark.read.parquet(scores_path)
    run_stream(spark, source, checkpoint, lambda df, e: payload_batch(wh, df, e, scores, load_time), max_files,
               schema=schemas.LANDED)


def run_payload_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.from_delivered(spark, base, work_folder(spark, "payload_stream"))
    known = read_table(spark, base, "games").select("game_id")
    stream_payloads(spark, f"{base.rstrip('/')}/{{app_details_raw.parquet}}", wh,
                    read_table(spark, base, "review_summaries_raw"), dt.datetime.now().replace(microsecond=0),
                    f"{wh.root}/_checkpoint", max_files=None)
    return loaded_games(wh, known)
