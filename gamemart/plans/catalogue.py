"""Catalogue ETL: landed store responses to validated game records, keyed dimensions and new games.

The landing tables hold one row per API response (`appid`, `fetched_at`, `body`). Every step is
a set operation over all responses: parse with declared schemas, keep valid game responses,
choose one response per app, skip apps already loaded, get-or-create companies and genres by
exact name, and number new rows after the current maximum ids with an exact distributed
position. Responses are grouped by app id, which spreads evenly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart import schemas
from gamemart.functions.dates import parse_release_date
from gamemart.functions.text import is_blank, strip_unicode
from gamemart.operators.ranking import with_position
from gamemart.session import work_folder
from gamemart.sources.tables import StarTables, load_star, read_table

UNKNOWN = "Unknown"

# ---------------------------------------------------------------- parsing

APP_FIELDS = ["type", "name", "publishers", "developers", "genres", "price_initial", "release_text"]


def _object_keys(body: str) -> Column:
    """Top-level keys of a body that is one JSON object and nothing else; NULL for any other text.

    Spark's JSON functions stop after the first value; inside brackets, text after it breaks the array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    return F.when(alone, F.json_object_keys(body))


def _app_entry(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add `_keys` (top-level keys, NULL unless the body is a JSON object) and `_entry` (the
    app's own entry parsed with the declared schema).

    The two come out of a generator: filters on them then read its result. As plain columns, each
    filter would be moved below them with a copy of the whole parse.
    """
    own = F.expr("get_json_object(body, concat('$.', cast(appid as string)))")
    parsed = F.struct(_object_keys("body").alias("_keys"), F.from_json(own, schemas.APP_ENTRY).alias("_entry"))
    return raw.select("appid", "fetched_at", "body", *(keep or []), F.inline(F.array(parsed)))


def _fields(entry: Column) -> list[Column]:
    data = entry["data"]
    return [
        data["type"].alias("type"),
        data["name"].alias("name"),
        data["publishers"].alias("publishers"),
        data["developers"].alias("developers"),
        F.transform(data["genres"], lambda g: g["description"]).alias("genres"),
        data["price_overview"]["initial"].alias("price_initial"),
        data["release_date"]["date"].alias("release_text"),
    ]


def _accepted(parsed: DataFrame) -> Column:
    return (
        F.col("_keys").isNotNull()
        & F.array_contains(F.col("_keys"), F.col("appid").cast("string"))
        & F.coalesce(F.col("_entry.success"), F.lit(False))
        & F.col("_entry.data").isNotNull()
    )


def parse_app_details(raw: DataFrame, keep_body: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Typed records of bodies that are JSON objects holding their own app id with success true and data."""
    extra = (["body"] if keep_body else []) + list(keep or [])
    parsed = _app_entry(raw, [c for c in extra if c != "body"])
    return parsed.where(_accepted(parsed)).select("appid", "fetched_at", *extra, *_fields(F.col("_entry")))


def quarantine_reason(parsed: DataFrame) -> Column:
    """First reason a landed app-detail response is unusable, NULL when valid."""
    name = F.col("_entry.data.name")
    return (
        F.when(F.col("_keys").isNull(), "unparseable")
        .when(~F.array_contains(F.col("_keys"), F.col("appid").cast("string")), "wrong_key")
        .when(~F.coalesce(F.col("_entry.success"), F.lit(False)) | F.col("_entry.data").isNull(), "not_success")
        .when(~F.coalesce(F.col("_entry.data.type") == "game", F.lit(False)), "not_game")
        .when(is_blank(name), "blank_name")
    )


def payload_quarantine(raw: DataFrame) -> DataFrame:
    """One row per unusable response with its first reason; valid responses give none."""
    parsed = _app_entry(raw)
    return parsed.select("appid", "fetched_at", quarantine_reason(parsed).alias("reason")).where(F.col("reason").isNotNull())


def parse_review_summaries(raw: DataFrame) -> DataFrame:
    """Review counts from bodies that are JSON objects; a missing summary or count gives 0."""
    parsed = raw.select(
        "appid", "fetched_at",
        _object_keys("body").alias("_keys"),
        F.from_json("body", schemas.REVIEW_BODY).alias("_r"),
    )
    return parsed.where(F.col("_keys").isNotNull()).select(
        "appid", "fetched_at",
        F.coalesce(F.col("_r.query_summary.total_reviews"), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.coalesce(F.col("_r.query_summary.total_positive"), F.lit(0)).cast("bigint").alias("total_positive"),
    )


# ---------------------------------------------------------------- validation and choice

def valid_game_responses(raw: DataFrame, keep_body: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Parsed responses that are games (type exactly 'game') with a non-blank name; adds `title`."""
    parsed = parse_app_details(raw, keep_body=keep_body, keep=keep)
    return parsed.where((F.col("type") == "game") & ~is_blank(F.col("name"))).withColumn(
        "title", strip_unicode(F.col("name"))
    )


def valid_game_records(raw: DataFrame) -> DataFrame:
    return valid_game_responses(raw).select("appid", "fetched_at", F.col("title").alias("name"))


def winning_responses(raw: DataFrame, order_by: list[str] | None = None) -> DataFrame:
    """Per app id, its valid game response with the earliest fetched_at (then the smallest body).

    `order_by` names other columns of `raw` that decide instead, such as an arrival sequence.
    """
    order = order_by or ["fetched_at", "body"]
    valid = valid_game_responses(raw, keep_body=True, keep=[c for c in order if c not in ("fetched_at", "body")])
    fields = ["fetched_at", "title", *APP_FIELDS]
    return (
        valid.groupBy("appid")
        .agg(F.min_by(F.struct(*fields), F.struct(*order)).alias("_w"))
        .select("appid", *[F.col(f"_w.{c}").alias(c) for c in fields])
    )


def latest_valid_responses(raw: DataFrame) -> DataFrame:
    """Per app id, its valid game response with the latest fetched_at (then the largest body)."""
    valid = valid_game_responses(raw, keep_body=True)
    fields = ["fetched_at", "title", *APP_FIELDS]
    return (
        valid.groupBy("appid")
        .agg(F.max_by(F.struct(*fields), F.struct("fetched_at", "body")).alias("_w"))
        .select("appid", *[F.col(f"_w.{c}").alias(c) for c in fields])
    )


def catalogue_price_changes(games: DataFrame, app_details_raw: DataFrame) -> DataFrame:
    """Catalogue games whose latest valid landed response lists a different price.

    The landed price follows the catalogue's price rule (cents to dollars, 0.00 without a price);
    a NULL catalogue price counts as different from any landed price.
    """
    latest = app_fields(latest_valid_responses(app_details_raw)).select(
        "appid", "fetched_at", F.col("base_price_usd").alias("landed_price"))
    catalogue = games.select("game_id", "steam_appid", "title", F.col("base_price_usd").alias("catalogue_price")) \
        .where(F.col("steam_appid").isNotNull())
    joined = catalogue.join(latest, catalogue["steam_appid"] == latest["appid"])
    return joined.where(~F.col("catalogue_price").eqNullSafe(F.col("landed_price"))).select(
        "game_id", "steam_appid", "title", "catalogue_price", "landed_price",
        (F.col("landed_price") - F.col("catalogue_price")).cast("decimal(11,2)").alias("price_change"),
        "fetched_at",
    )


def earliest_valid_response(raw: DataFrame) -> DataFrame:
    return winning_responses(raw).select("appid", "fetched_at", F.col("title").alias("name"))


def new_apps_only(winners: DataFrame, games: DataFrame) -> DataFrame:
    """Winning responses whose app id is not a (non-NULL) steam_appid of the catalogue."""
    known = games.select(F.col("steam_appid").alias("appid")).where(F.col("appid").isNotNull())
    return winners.join(known, "appid", "left_anti")


# ---------------------------------------------------------------- derived fields

def primary_party(names: Column) -> Column:
    """First list element verbatim; 'Unknown' for a NULL, missing or empty list or a NULL first element."""
    return F.coalesce(F.get(names, 0), F.lit(UNKNOWN))


def genre_set(genres: Column) -> Column:
    """Distinct non-NULL genre descriptions sorted by code point; empty when absent."""
    cleaned = F.filter(F.coalesce(genres, F.array().cast("array<string>")), lambda g: g.isNotNull())
    return F.array_sort(F.array_distinct(cleaned))


def listed_price(price_initial: Column) -> Column:
    """List price in cents to dollars, exactly; NULL when no price is given."""
    return (price_initial.cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(10,2)")


def base_price(price_initial: Column) -> Column:
    """List price in cents to dollars, exactly; 0.00 when no price is given."""
    return F.coalesce(listed_price(price_initial), F.lit(0).cast("decimal(10,2)"))


def app_fields(winners: DataFrame) -> DataFrame:
    """Per app: title, first publisher and developer, genre set, indie flag, price and release date."""
    genres = genre_set(F.col("genres"))
    return winners.select(
        "appid", "fetched_at", "title",
        primary_party(F.col("publishers")).alias("publisher"),
        primary_party(F.col("developers")).alias("developer"),
        genres.alias("genres"),
        F.array_contains(genres, "Indie").alias("is_indie"),
        base_price(F.col("price_initial")).alias("base_price_usd"),
        parse_release_date(F.col("release_text")).alias("release_date"),
    )


def review_scores(reviews_raw: DataFrame, latest: bool = False) -> DataFrame:
    """Per app id: 100 * positive / total from its earliest parseable summary, or its latest one
    (larger total on ties, then more positives), rounded half to even; NULL for no reviews or more
    positives than reviews."""
    parsed = parse_review_summaries(reviews_raw)
    counts = F.struct("total_reviews", "total_positive")
    if latest:
        chosen = F.max_by(counts, F.struct("fetched_at", "total_reviews", "total_positive"))
    else:
        chosen = F.min_by(counts, F.struct("fetched_at", -F.col("total_reviews"), -F.col("total_positive")))
    first = parsed.groupBy("appid").agg(chosen.alias("_s"))
    total = F.col("_s.total_reviews")
    positive = F.col("_s.total_positive")
    pct = F.bround(F.try_divide(positive.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)")), 2)
    usable = (total > 0) & (positive <= total)
    return first.select("appid", F.when(usable, pct).cast("decimal(5,2)").alias("positive_review_pct"))


def incoming_games(db: StarTables, app_details_raw: DataFrame, review_summaries_raw: DataFrame) -> DataFrame:
    """The apps a load would insert, with every field it stores (company and genre names unresolved)."""
    winners = new_apps_only(winning_responses(app_details_raw), db.games)
    return app_fields(winners).join(review_scores(review_summaries_raw), "appid", "left")


# ---------------------------------------------------------------- keyed loads

def _max_id(dim: DataFrame, id_col: str) -> DataFrame:
    return dim.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_max_id"))


def upsert_names(dim: DataFrame, id_col: str, incoming: DataFrame, order: list[str]) -> DataFrame:
    """Get-or-create by exact name: the whole dimension after adding unseen names.

    `incoming` has a `name` column and the `order` columns; each new name is numbered after the
    current maximum id in the order of its first occurrence (then by name). Existing rows and
    ids are untouched; other attributes of new rows are NULL.
    """
    first = incoming.groupBy("name").agg(F.min(F.struct(*order)).alias("_first"))
    fresh = first.join(dim.select("name"), "name", "left_anti").select("name", *[F.col(f"_first.{c}").alias(c) for c in order])
    numbered = with_position(fresh, [*order, "name"], position_col="_pos").crossJoin(
        F.broadcast(_max_id(dim, id_col)))
    added = numbered.select((F.col("_max_id") + F.col("_pos")).alias(id_col), "name")
    for field in dim.schema.fields:
        if field.name not in (id_col, "name"):
            added = added.withColumn(field.name, F.lit(None).cast(field.dataType))
    return dim.unionByName(added.select(*dim.columns))


@dataclass(frozen=True)
class CatalogueLoad:
    """Everything one catalogue load writes, plus the per-game view of what it loaded."""

    publishers: DataFrame
    developers: DataFrame
    genres: DataFrame
    games_added: DataFrame
    links_added: DataFrame
    loaded: DataFrame


def plan_dimensions(
    db: StarTables, incoming: DataFrame, order: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publishers, developers and genres after get-or-create of the incoming games' names."""
    order = order or ["appid"]
    publishers = upsert_names(db.publishers, "publisher_id", incoming.select(F.col("publisher").alias("name"), *order), order)
    developers = upsert_names(db.developers, "developer_id", incoming.select(F.col("developer").alias("name"), *order), order)
    genre_names = incoming.select(F.explode("genres").alias("name"), *order)
    genres = upsert_names(db.genres, "genre_id", genre_names, order)
    return publishers, developers, genres


def plan_games(
    db: StarTables, incoming: DataFrame, publishers: DataFrame, developers: DataFrame, genres: DataFrame,
    load_time: dt.datetime, order: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New game rows, their new bridge rows and the per-game view, against the given dimensions."""
    order = order or ["appid"]
    numbered = with_position(incoming, order, position_col="_pos").crossJoin(
        F.broadcast(_max_id(db.games, "game_id")))
    pubs = publishers.select(F.col("name").alias("publisher"), "publisher_id")
    devs = developers.select(F.col("name").alias("developer"), "developer_id")
    resolved = (
        numbered.withColumn("game_id", F.col("_max_id") + F.col("_pos"))
        .join(pubs, "publisher", "left")
        .join(devs, "developer", "left")
    )
    games_added = resolved.select(
        F.col("game_id").cast("bigint"), F.col("appid").alias("steam_appid"), "title", "publisher_id", "developer_id",
        "release_date", "base_price_usd", "positive_review_pct", "is_indie",
        F.lit(load_time).cast("timestamp_ntz").alias("created_at"),
    )
    links = (
        resolved.select("game_id", F.explode("genres").alias("name"))
        .join(genres.select("name", "genre_id"), "name")
        .select(F.col("game_id").cast("bigint"), "genre_id")
        .distinct()
        .join(db.game_genres.select("game_id", "genre_id"), ["game_id", "genre_id"], "left_anti")
    )
    loaded = resolved.select(
        "game_id", F.col("appid").alias("steam_appid"), "title", "publisher", "developer", "genres", "is_indie",
        "base_price_usd", "release_date", "positive_review_pct", *[c for c in order if c != "appid"],
    )
    return games_added, links, loaded


def plan_catalogue_load(
    db: StarTables,
    incoming: DataFrame,
    load_time: dt.datetime,
    order: list[str] | None = None,
) -> CatalogueLoad:
    """Resolve and number a batch of incoming games against the current tables.

    `incoming` is `incoming_games(...)` output; `order` is the load order (default ascending
    app id). Nothing is written here.
    """
    publishers, developers, genres = plan_dimensions(db, incoming, order)
    games_added, links, loaded = plan_games(db, incoming, publishers, developers, genres, load_time, order)
    return CatalogueLoad(publishers, developers, genres, games_added, links, loaded)


def ingest_summary(app_details_raw: DataFrame, incoming: DataFrame) -> DataFrame:
    """Inserted and skipped counts over the distinct landed app ids."""
    distinct_apps = app_details_raw.select("appid").distinct().agg(F.count(F.lit(1)).alias("_apps"))
    inserted = incoming.agg(F.count(F.lit(1)).alias("inserted"))
    return inserted.crossJoin(distinct_apps).select(
        "inserted", (F.col("_apps") - F.col("inserted")).alias("skipped")
    )


LOADED_COLUMNS = ["steam_appid", "title", "publisher", "developer", "genres", "is_indie",
                  "base_price_usd", "release_date", "positive_review_pct"]


# ---------------------------------------------------------------- runners over delivered tables

def _landed(spark: SparkSession, base: str) -> tuple[StarTables, DataFrame, DataFrame]:
    return (load_star(spark, base), read_table(spark, base, "app_details_raw"), read_table(spark, base, "review_summaries_raw"))


def run_app_details_parse(spark: SparkSession, base: str) -> DataFrame:
    return parse_app_details(read_table(spark, base, "app_details_raw"))


def run_review_summary_parse(spark: SparkSession, base: str) -> DataFrame:
    return parse_review_summaries(read_table(spark, base, "review_summaries_raw"))


def run_valid_game_records(spark: SparkSession, base: str) -> DataFrame:
    return valid_game_records(read_table(spark, base, "app_details_raw"))


def run_earliest_valid_response(spark: SparkSession, base: str) -> DataFrame:
    return earliest_valid_response(read_table(spark, base, "app_details_raw"))


def run_new_apps_only(spark: SparkSession, base: str) -> DataFrame:
    winners = winning_responses(read_table(spark, base, "app_details_raw"))
    return new_apps_only(winners, read_table(spark, base, "games")).select("appid")


def run_primary_parties(spark: SparkSession, base: str) -> DataFrame:
    return app_fields(winning_responses(read_table(spark, base, "app_details_raw"))).select("appid", "publisher", "developer")


def run_genre_flags(spark: SparkSession, base: str) -> DataFrame:
    return app_fields(winning_responses(read_table(spark, base, "app_details_raw"))).select("appid", "genres", "is_indie")


def run_base_price_extract(spark: SparkSession, base: str) -> DataFrame:
    return app_fields(winning_responses(read_table(spark, base, "app_details_raw"))).select("appid", "base_price_usd")


def run_release_date_parse(spark: SparkSession, base: str) -> DataFrame:
    return app_fields(winning_responses(read_table(spark, base, "app_details_raw"))).select("appid", "release_date")


def run_review_score(spark: SparkSession, base: str) -> DataFrame:
    return review_scores(read_table(spark, base, "review_summaries_raw"))


def run_payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the unusable landed responses with their reasons to a quarantine table and return it."""
    out = work_folder(spark, "payload_quarantine")
    payload_quarantine(read_table(spark, base, "app_details_raw")).write.parquet(out)
    return spark.read.parquet(out)


def run_ingest_summary(spark: SparkSession, base: str) -> DataFrame:
    db, raw, reviews = _landed(spark, base)
    return ingest_summary(raw, new_apps_only(winning_responses(raw), db.games))


def run_catalogue_price_changes(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_price_changes(read_table(spark, base, "games"), read_table(spark, base, "app_details_raw"))
