"""Jobs that follow changes of apps over time: the history of their store data, and a refresh of loaded games.

Both start from `listed_responses`, which reads each landed body into typed fields and keeps those. Bodies only
travel where two responses of an app have the same fetch time and say different things.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gamemart.functions.dates import parse_release_date
from gamemart.plans import catalogue as cat
from gamemart.plans.integrity import IntegrityError, require_clean_audit, require_no_violations
from gamemart.session import work_folder
from gamemart.sources.tables import StarTables, read_table, stage_table
from gamemart.sources.warehouse import Warehouse

LISTED = ["title", "publisher", "developer", "genres", "base_price_usd", "release_date"]


def _listed_fields(valid: DataFrame, *more: str) -> DataFrame:
    return valid.select(
        "appid", "fetched_at", *more, "title",
        F.get("publishers", 0).alias("publisher"), F.get("developers", 0).alias("developer"), cat.genre_set(F.col("genres")).alias("genres"),
        cat.listed_price(F.col("price_initial")).alias("base_price_usd"), parse_release_date(F.col("release_text")).alias("release_date"),
    )


def listed_responses(app_details_raw: DataFrame) -> DataFrame:
    """What the store listed for each app and fetch time: one row per valid game response.

    Fields that a response lacks are NULL (genres: empty). Of several responses with the same app and time, the
    one with the smallest body counts.
    """
    parsed = stage_table(_listed_fields(cat.valid_game_responses(app_details_raw)).distinct(), "listed_responses")
    key = ["appid", "fetched_at"]
    contested = parsed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key)
    bodies = _listed_fields(cat.valid_game_responses(app_details_raw.join(contested, key, "left_semi"), keep_body=True), "body")
    settled = bodies.groupBy(*key).agg(F.min(F.struct("body", *LISTED)).alias("_r")).select(*key, *[f"_r.{c}" for c in LISTED])
    return parsed.join(contested, key, "left_anti").unionByName(settled)


# ---------------------------------------------------------------- history

def catalogue_history(responses: DataFrame) -> DataFrame:
    """Versions of each app's store data with the time span in which they were seen.

    `responses` come from `listed_responses`. In order of time, a response that differs from the one before
    starts a new version, also when it repeats an older state. `valid_to` is the start of the next version and
    NULL for the last. Missing companies are `Unknown` and a missing price is 0.00, as in a load.
    """
    unknown = F.lit(cat.UNKNOWN)
    states = responses.withColumns({
        "publisher": F.coalesce("publisher", unknown), "developer": F.coalesce("developer", unknown),
        "base_price_usd": F.coalesce("base_price_usd", F.lit(0).cast("decimal(10,2)")),
    })
    by_time = Window.partitionBy("appid").orderBy("fetched_at")
    state = F.struct(*LISTED)
    starts = states.withColumn("_before", F.lag(state).over(by_time)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return starts.select(
        "appid", F.row_number().over(by_time).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"), *LISTED,
    )


def state_at(history: DataFrame, when: str) -> DataFrame:
    """The version of each app that was current at a time given as text, such as `2025-03-01 00:00:00`."""
    moment = F.lit(when).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


# ---------------------------------------------------------------- refresh

def latest_listing(responses: DataFrame) -> DataFrame:
    """Per app the fields of its latest response; `responses` come from `listed_responses`."""
    return responses.groupBy("appid").agg(F.max_by(F.struct(*LISTED), "fetched_at").alias("_r")).select("appid", *[f"_r.{c}" for c in LISTED])


def refresh_catalogue(wh: Warehouse, app_details_raw: DataFrame, review_summaries_raw: DataFrame) -> DataFrame:
    """Bring the games of the warehouse up to date with what the store lists now; returns `catalogue_view`.

    A field that the latest response lacks keeps its stored value. Companies and genres are matched by exact name and
    added when missing. Games keep their ids and load times. Genre links change only for games whose
    response lists genres. All tables change in one commit, or none does if a check fails or the last
    audit of the warehouse found violations.
    """
    require_clean_audit(wh)
    db = wh.star()
    latest = latest_listing(listed_responses(app_details_raw)).join(cat.review_scores(review_summaries_raw, latest=True), "appid", "full")
    known = db.games.select("game_id", F.col("steam_appid").alias("appid")).where("appid is not null")
    news = stage_table(known.join(latest, "appid"), "catalogue_news")

    dimensions = {}
    for table, key, names in (("publishers", "publisher_id", F.col("publisher")), ("developers", "developer_id", F.col("developer")), ("genres", "genre_id", F.explode("genres"))):
        found = news.select(names.alias("name"), "appid").where("name is not null")
        old = getattr(db, table)
        dimensions[table] = ("append", cat.upsert_names(old, key, found, ["appid"]).join(old.select(key), key, "left_anti"))
    version = wh.stage(dimensions)
    publishers, developers, genres = (getattr(db, t).unionByName(wh.staged(t, version)) for t in dimensions)

    listed = (
        news.join(publishers.select(F.col("name").alias("publisher"), F.col("publisher_id").alias("_publisher")), "publisher", "left")
        .join(developers.select(F.col("name").alias("developer"), F.col("developer_id").alias("_developer")), "developer", "left")
        .select("game_id", F.struct(
            "title", F.col("_publisher").alias("publisher_id"), F.col("_developer").alias("developer_id"), "release_date", "base_price_usd", "positive_review_pct",
            F.when(F.size("genres") > 0, F.array_contains("genres", "Indie")).alias("is_indie")).alias("_new"))
    )
    updated = ("title", "publisher_id", "developer_id", "release_date", "base_price_usd", "positive_review_pct", "is_indie")
    games = db.games.join(listed, "game_id", "left").select(*[F.coalesce(f"_new.{c}", c).alias(c) if c in updated else F.col(c) for c in db.games.columns])
    with_genres = news.where(F.size("genres") > 0)
    links = with_genres.select("game_id", F.explode("genres").alias("name")).join(genres.select("name", "genre_id"), "name").select("game_id", "genre_id")
    kept = db.game_genres.join(with_genres.select("game_id"), "game_id", "left_anti")
    rows = {"games": ("replace", games), "game_genres": ("replace", kept.unionByName(links))}
    if wh.stage(rows) != version:
        raise RuntimeError("another writer committed to the warehouse during the refresh")

    after = wh.staged("games", version)
    if (before := db.games.count()) != (now := after.count()):
        raise IntegrityError(f"the refresh would turn {before} games into {now}; nothing was changed")
    require_no_violations(repeated_keys({"publishers": publishers, "developers": developers, "genres": genres}), "catalogue refresh")
    wh.publish(version, {t: mode for t, (mode, _) in {**dimensions, **rows}.items()}, {"load": "catalogue_refresh"})
    return catalogue_view(wh.star())


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key) of ids, in the first column, that occur more than once."""
    parts = [df.groupBy(F.col(df.columns[0]).alias("key")).count().where("count > 1").select(F.lit(name).alias("table_name"), F.col("key").cast("string")) for name, df in tables.items()]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def catalogue_view(db: StarTables) -> DataFrame:
    """Every game with the names of its companies and genres; genres are sorted, and empty without any."""
    genres = db.game_genres.join(db.genres.withColumnRenamed("name", "_genre"), "genre_id").groupBy("game_id").agg(F.array_sort(F.collect_set("_genre")).alias("genres"))
    return (
        db.games.join(db.publishers.select("publisher_id", F.col("name").alias("publisher")), "publisher_id", "left")
        .join(db.developers.select("developer_id", F.col("name").alias("developer")), "developer_id", "left").join(genres, "game_id", "left")
        .select("game_id", "title", "publisher", "developer", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
                "is_indie", "release_date", "base_price_usd", "positive_review_pct")
    )


# ---------------------------------------------------------------- runners

def run_catalogue_history(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_history(listed_responses(read_table(spark, base, "app_details_raw")))


def run_catalogue_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh a warehouse over the delivered catalogue; returns every game as it is afterwards."""
    wh = Warehouse.from_delivered(spark, base, work_folder(spark, "catalogue_refresh"))
    return refresh_catalogue(wh, read_table(spark, base, "app_details_raw"), read_table(spark, base, "review_summaries_raw"))
