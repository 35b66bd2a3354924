"""Jobs that write: catalogue loads, the sales fact reload, table creation and seeding.

All of them write through a `Warehouse`, so each load becomes visible as a whole or not at all;
a stopped load is re-run from the same committed state and rewrites the same version folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart import schemas
from gamemart.operators.ranking import with_position
from gamemart.operators.sales import SALE_COLUMNS, earliest_copies
from gamemart.operators.skew import hot_keys, split_hot_join
from gamemart.plans import catalogue as cat
from gamemart.plans.integrity import IntegrityError, require_clean_audit, require_dimensions, require_no_violations, sales_totals
from gamemart.session import shuffle_partitions_for, work_folder
from gamemart.sources.tables import StarTables, load_star, read_table
from gamemart.sources.warehouse import Warehouse

# A task of a job on all sales handles about this many, so its memory doesn't grow with the feed.
SALES_PER_TASK = 1_000_000

# ---------------------------------------------------------------- catalogue loads


def _load_violations(db: StarTables, wh: Warehouse, version: int) -> DataFrame:
    """Key and foreign-key problems the staged rows of a catalogue load would introduce."""
    new_games = wh.staged("games", version)
    links = wh.staged("game_genres", version)
    problems = []

    def add(df: DataFrame, what: str) -> None:
        problems.append(df.select(F.lit(what).alias("problem"), F.col("_k").cast("string").alias("value")))

    def repeated(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("_k")).count().where("count > 1")

    add(new_games.select(F.col("game_id").alias("_k")).join(db.games.select(F.col("game_id").alias("_k")), "_k", "left_semi"),
        "game_id exists")
    add(repeated(new_games, "game_id"), "game_id repeated")
    old_apps = db.games.select(F.col("steam_appid").alias("_k")).where(F.col("_k").isNotNull())
    add(new_games.select(F.col("steam_appid").alias("_k")).join(old_apps, "_k", "left_semi"), "steam_appid exists")
    add(repeated(new_games, "steam_appid"), "steam_appid repeated")
    for dim, key in (("publishers", "publisher_id"), ("developers", "developer_id"), ("genres", "genre_id")):
        after = getattr(db, dim).unionByName(wh.staged(dim, version))
        add(repeated(after, key), f"{key} repeated")
        add(repeated(wh.staged(dim, version).join(getattr(db, dim).select("name"), "name", "left_semi"), "name"),
            f"{dim} name exists")
        child = links if dim == "genres" else new_games
        add(child.select(F.col(key).alias("_k")).join(after.select(F.col(key).alias("_k")), "_k", "left_anti"),
            f"unknown {key}")
    add(links.select(F.col("game_id").alias("_k")).join(new_games.select(F.col("game_id").alias("_k")), "_k", "left_anti"),
        "link to unknown game")
    add(repeated(links.select(F.concat_ws(",", "game_id", "genre_id").alias("k")), "k"), "link repeated")
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out


def ingest_catalogue(
    wh: Warehouse,
    app_details_raw: DataFrame,
    review_summaries_raw: DataFrame,
    load_time: dt.datetime,
    *,
    winners: DataFrame | None = None,
    scores: DataFrame | None = None,
    order: list[str] | None = None,
    info: dict[str, str] | None = None,
    on_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load new games from landed responses into the warehouse; returns one row per loaded game.

    Steps: validate and choose one response per app (or use `winners`), skip known apps,
    get-or-create publishers, developers and genres by exact name, append games numbered above
    the current maximum, append one bridge row per new game and distinct genre. The new rows are
    staged as the next version, their keys and foreign keys are checked against the current
    tables, and only a clean load is published; on a violation the tables stay unchanged.
    The log record holds how many apps were inserted and skipped, also when none was new.
    Fails at once when the warehouse's last audit found violations.
    """
    require_clean_audit(wh)
    spark = wh.spark
    db = wh.star()
    chosen = winners if winners is not None else cat.winning_responses(app_details_raw)
    extra = [c for c in (order or []) if c != "appid"]
    incoming = cat.app_fields(cat.new_apps_only(chosen, db.games)).join(
        scores if scores is not None else cat.review_scores(review_summaries_raw), "appid", "left"
    )
    if extra:
        incoming = incoming.join(chosen.select("appid", *extra), "appid")
    stage = f"{wh.root}/_staging/v={wh.version(refresh=True) + 1:08d}/incoming"
    incoming.write.mode("overwrite").parquet(stage)
    incoming = spark.read.parquet(stage)
    inserted = incoming.count()
    apps = app_details_raw.select("appid").distinct().count()
    record = {"load": "catalogue", "load_time": load_time.isoformat(), "inserted": str(inserted), "skipped": str(apps - inserted), **(info or {})}
    if inserted == 0:
        wh.publish(wh.version() + 1, {}, record)
        return incoming.withColumnRenamed("appid", "steam_appid").select(*cat.LOADED_COLUMNS, *extra).limit(0)

    def added(dim: DataFrame, old: DataFrame, key: str) -> DataFrame:
        return dim.join(old.select(key), key, "left_anti")

    # New company and genre rows are written first; games and links resolve against the written
    # rows, so each table is computed once. All of it stays invisible until published.
    publishers, developers, genres = cat.plan_dimensions(db, incoming, order)
    dims = {
        "publishers": ("append", added(publishers, db.publishers, "publisher_id")),
        "developers": ("append", added(developers, db.developers, "developer_id")),
        "genres": ("append", added(genres, db.genres, "genre_id")),
    }
    version = wh.stage(dims, on_written=on_written)
    after = {name: getattr(db, name).unionByName(wh.staged(name, version)) for name in dims}
    games_added, links, _ = cat.plan_games(db, incoming, after["publishers"], after["developers"], after["genres"],
                                          load_time, order)
    facts = {"games": ("append", games_added), "game_genres": ("append", links)}
    if wh.stage(facts, on_written=on_written) != version:
        raise RuntimeError("another writer committed to the warehouse during the load")
    require_no_violations(_load_violations(db, wh, version), "catalogue load")
    wh.publish(version, {t: m for t, (m, _) in {**dims, **facts}.items()}, record)
    staged_games = wh.staged("games", version).select("game_id", "steam_appid")
    return (
        staged_games.join(incoming.withColumnRenamed("appid", "steam_appid"), "steam_appid")
        .select(*cat.LOADED_COLUMNS, *extra)
    )


def catalogue_state(wh: Warehouse) -> DataFrame:
    """Every game with its company names and sorted distinct genre names from the bridge."""
    db = wh.star()
    genre_lists = (
        db.game_genres.join(db.genres.select("genre_id", F.col("name").alias("genre")), "genre_id")
        .groupBy("game_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    )
    return (
        db.games.select("game_id", "steam_appid", "title", "publisher_id", "developer_id")
        .join(db.publishers.select("publisher_id", F.col("name").alias("publisher")), "publisher_id", "left")
        .join(db.developers.select("developer_id", F.col("name").alias("developer")), "developer_id", "left")
        .join(genre_lists, "game_id", "left")
        .select("game_id", "steam_appid", "title", "publisher", "developer",
                F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"))
    )


class LoadStopped(RuntimeError):
    """Raised by a write hook to stop a load part-way."""


def ingest_with_restart(
    wh: Warehouse, app_details_raw: DataFrame, review_summaries_raw: DataFrame, load_time: dt.datetime,
    stop_after: int = 2,
) -> DataFrame:
    """Run a catalogue load that stops after `stop_after` table writes, resume it to completion,
    then run it once more (which must insert nothing). Returns the final catalogue state."""
    written: list[str] = []

    def stop(table: str) -> None:
        written.append(table)
        if len(written) >= stop_after:
            raise LoadStopped(f"stopped after writing {written}")

    try:
        ingest_catalogue(wh, app_details_raw, review_summaries_raw, load_time, on_written=stop)
    except LoadStopped:
        pass
    ingest_catalogue(wh, app_details_raw, review_summaries_raw, load_time)
    again = ingest_catalogue(wh, app_details_raw, review_summaries_raw, load_time)
    if not again.isEmpty():
        raise IntegrityError("a repeated catalogue load inserted games")
    return catalogue_state(wh)


def ingest_by_day(wh: Warehouse, app_details_raw: DataFrame, review_summaries_raw: DataFrame) -> DataFrame:
    """One committed catalogue load per calendar day of `fetched_at`, in day order.

    Each day's load sees the tables the previous day left, so an app loaded earlier is skipped
    later, and an app is loaded on the first day it has a valid response. That day's earliest
    valid response is the app's earliest valid response overall, so responses are validated and
    chosen once for all days (staged), and each day loads the apps whose choice falls on it.
    A day without new apps is committed too, so every landing day has a record with its own counts.
    The days are a small driver-side list, like micro-batches.
    Returns (steam_appid, load_day, game_id) for every game loaded by any day.
    """
    spark = wh.spark
    stage = f"{wh.root}/_staging/by_day"
    cat.winning_responses(app_details_raw).withColumn("load_day", F.to_date("fetched_at")).write.mode(
        "overwrite").parquet(f"{stage}/winners")
    cat.review_scores(review_summaries_raw).write.mode("overwrite").parquet(f"{stage}/reviews")
    winners = spark.read.parquet(f"{stage}/winners")
    landed = app_details_raw.select("appid", F.to_date("fetched_at").alias("load_day")).where("load_day is not null")
    days = [r[0] for r in landed.select("load_day").distinct().orderBy("load_day").collect()]
    for day in days:
        todays = winners.where(F.col("load_day") == F.lit(day)).drop("load_day")
        load_time = dt.datetime.combine(day, dt.time(23, 59, 59))
        ingest_catalogue(wh, landed.where(F.col("load_day") == F.lit(day)), review_summaries_raw, load_time, winners=todays,
                         scores=spark.read.parquet(f"{stage}/reviews"), info={"load_day": day.isoformat()})
    parts = []
    for record in wh.log():
        day = (record["info"] or {}).get("load_day")
        if day and (record["changes"] or {}).get("games") == "append":
            games = spark.read.schema(schemas.INPUT_SCHEMAS["games"]).parquet(wh._folder("games", record["version"]))
            parts.append(games.select("steam_appid", F.lit(dt.date.fromisoformat(day)).alias("load_day"), "game_id"))
    if not parts:
        return spark.createDataFrame([], "steam_appid bigint, load_day date, game_id bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- sales fact

def sale_rejection(games: DataFrame, platforms: DataFrame, countries: DataFrame, sales: DataFrame,
                   hot: list | None = None) -> DataFrame:
    """Add `reason`: the first constraint a sale breaks, NULL when it is accepted.

    `hot` lists game ids holding a large share of the sales; their rows are spread over several
    tasks in the game lookup.
    """
    g = games.select("game_id").distinct().withColumn("_game", F.lit(True))
    p = F.broadcast(platforms.select("platform_id").distinct().withColumn("_platform", F.lit(True)))
    c = F.broadcast(countries.select("country_id").distinct().withColumn("_country", F.lit(True)))
    flagged = (
        split_hot_join(sales, g, "game_id", "left", hot or [], salt_source="sale_id")
        .join(p, "platform_id", "left").join(c, "country_id", "left")
    )
    reason = (
        F.when(F.col("_game").isNull(), "unknown_game")
        .when(F.col("_platform").isNull(), "unknown_platform")
        .when(F.col("_country").isNull(), "unknown_country")
        .when(F.col("units_sold") < 0, "negative_units")
        .when(F.col("revenue_usd").isNull(), "missing_revenue")
        .when(F.col("revenue_usd") < 0, "negative_revenue")
    )
    return flagged.withColumn("reason", reason).drop("_game", "_platform", "_country")


def sales_quarantine(db: StarTables) -> DataFrame:
    """Each rejected sale (judged on its earliest-loaded copy) with the first constraint it breaks."""
    hot = hot_keys(db.sales.select("game_id"), "game_id")
    judged = sale_rejection(db.games, db.platforms, db.countries, earliest_copies(db.sales), hot)
    return judged.where(F.col("reason").isNotNull()).select("sale_id", "reason")


def reload_sales_fact(db: StarTables, wh: Warehouse) -> DataFrame:
    """Replace the fact with the delivered feed: check dimensions, quarantine rejects, renumber, report.

    Fails before writing when games, platforms or countries is empty, or when the warehouse's last
    audit found violations. Each sale is kept once as
    its earliest-loaded copy; accepted sales get ids 1..n in ascending delivered `sale_id` (an
    exact distributed numbering) and are written partitioned by sale month together with the
    quarantine, in one commit.
    """
    require_clean_audit(wh)
    require_dimensions(db)
    hot = hot_keys(db.sales.select("game_id"), "game_id")
    with shuffle_partitions_for(wh.spark, db.sales.count(), SALES_PER_TASK) as partitions:
        # copies meet before they are sorted, so no task sorts a whole input file
        judged = sale_rejection(db.games, db.platforms, db.countries, earliest_copies(db.sales.repartition("sale_id")), hot)
        stage = f"{wh.root}/_staging/v={wh.version() + 1:08d}/judged"
        judged.write.mode("overwrite").parquet(stage)
        judged = wh.spark.read.parquet(stage)
        rejected = judged.where(F.col("reason").isNotNull())
        accepted = judged.where(F.col("reason").isNull()).drop("reason")
        numbered = with_position(accepted, ["sale_id"], position_col="_new_id", partitions=partitions)
        fact = numbered.select(
            F.col("_new_id").alias("sale_id"), *[F.col(c) for c in SALE_COLUMNS],
            F.trunc("sale_date", "month").alias("sale_month"),
        )
        version = wh.commit(
            # rows of a month go to as many tasks as its size needs, so each month gets few, even files
            {"sales": ("replace", fact.hint("rebalance", "sale_month")), "sales_quarantine": ("replace", rejected)},
            {"load": "sales_reload"},
            partition_by={"sales": ["sale_month"]},
        )
    loaded = wh.spark.read.parquet(wh._folder("sales", version)).select("sale_id", *SALE_COLUMNS)
    return sales_totals(loaded)


# ---------------------------------------------------------------- table creation and seeding

NOT_NULL_COLUMNS = {
    "publishers": {"publisher_id", "name"}, "developers": {"developer_id", "name"}, "genres": {"genre_id", "name"},
    "platforms": {"platform_id", "name"}, "countries": {"country_id", "name"}, "games": {"game_id", "title"},
    "game_genres": {"game_id", "genre_id"}, "sales": set(schemas.SALES.fieldNames()),
}


def create_star_tables(spark: SparkSession, delivered: dict[str, DataFrame], location: str,
                       database: str = "gamemart") -> DataFrame:
    """Drop and create the eight star tables, empty, with the delivered columns and types.

    The sales fact takes the feed's columns without `loaded_at`. Returns one row per table and
    column with its position and type as the catalog records them, and its declared nullability.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    rows = []
    for table in schemas.STAR_ORDER:
        source = delivered["game_sales" if table == "sales" else table].schema
        fields = [f for f in source.fields if not (table == "sales" and f.name == "loaded_at")]
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}{' NOT NULL' if f.name in NOT_NULL_COLUMNS[table] else ''}"
            for f in fields
        )
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        comment = schemas.TABLE_COMMENTS[table].replace("'", "\\'")
        spark.sql(f"CREATE TABLE {database}.{table} ({cols}) USING parquet COMMENT '{comment}' "
                  f"LOCATION '{location}/{table}'")
        # Parquet tables in the session catalog do not keep NOT NULL; report the declared nullability,
        # which the integrity checks enforce.
        for i, f in enumerate(spark.table(f"{database}.{table}").schema.fields, start=1):
            rows.append((table, f.name, i, f.dataType.simpleString(), f.name not in NOT_NULL_COLUMNS[table]))
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, nullable boolean")


def seed_dimensions(wh: Warehouse, platforms: DataFrame, countries: DataFrame, genres: DataFrame) -> DataFrame:
    """Load seed lists into empty dimensions with ids 1..n in list order (ascending given id).

    Fails when any of the three tables already holds rows. Returns (table_name, id, name).
    """
    for name in ("platforms", "countries", "genres"):
        if not wh.read(name).isEmpty():
            raise IntegrityError(f"{name} is not empty; seeding refused")
    seeded = {}
    for name, df, key in (("platforms", platforms, "platform_id"), ("countries", countries, "country_id"),
                          ("genres", genres, "genre_id")):
        numbered = with_position(df, [key], position_col="_seq")
        seeded[name] = numbered.select(F.col("_seq").alias(key), *[c for c in df.columns if c != key])
    wh.commit({n: ("replace", df) for n, df in seeded.items()}, {"load": "seed"})
    parts = [wh.read(n).select(F.lit(n).alias("table_name"), F.col(k).alias("id"), "name")
             for n, k in (("platforms", "platform_id"), ("countries", "country_id"), ("genres", "genre_id"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- runners

def _landed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "app_details_raw"), read_table(spark, base, "review_summaries_raw")


def run_catalogue_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the landed responses into a warehouse copy of the delivered catalogue."""
    wh = Warehouse.from_delivered(spark, base, work_folder(spark, "catalogue"))
    raw, reviews = _landed(spark, base)
    loaded = ingest_catalogue(wh, raw, reviews, dt.datetime.now().replace(microsecond=0))
    out = f"{wh.root}/_loaded"
    loaded.write.parquet(out)
    return spark.read.parquet(out)


def run_catalogue_ingest_restart(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.from_delivered(spark, base, work_folder(spark, "catalogue_restart"))
    raw, reviews = _landed(spark, base)
    return ingest_with_restart(wh, raw, reviews, dt.datetime(2026, 1, 31, 0, 0, 0))


def run_catalogue_sequential_loads(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.from_delivered(spark, base, work_folder(spark, "catalogue_daily"))
    raw, reviews = _landed(spark, base)
    return ingest_by_day(wh, raw, reviews)


def run_sales_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Judge the delivered feed and write the rejected sales with reasons to a quarantine table."""
    out = work_folder(spark, "sales_quarantine")
    sales_quarantine(load_star(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def run_sales_fact_reload(spark: SparkSession, base: str) -> DataFrame:
    db = load_star(spark, base)
    wh = Warehouse.empty(spark, work_folder(spark, "sales_fact"))
    return reload_sales_fact(db, wh)


def run_star_tables_create(spark: SparkSession, base: str) -> DataFrame:
    """Create the star tables with the columns and types that the delivered files have."""
    delivered = {n: spark.read.parquet(f"{base.rstrip('/')}/{n}.parquet") for n in (
        "publishers", "developers", "genres", "platforms", "countries", "games", "game_genres", "game_sales")}
    return create_star_tables(spark, delivered, work_folder(spark, "star_tables"))


def run_seed_dimensions_load(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse.empty(spark, work_folder(spark, "seed"))
    return seed_dimensions(wh, read_table(spark, base, "platforms"), read_table(spark, base, "countries"),
                           read_table(spark, base, "genres"))


def _catalogue_load(spark: SparkSession, base: str) -> tuple[Warehouse, int | None]:
    """Run one catalogue load into a warehouse over the delivered tables; returns it and the
    version the load wrote (None when there was nothing to load)."""
    wh = Warehouse.from_delivered(spark, base, work_folder(spark, "catalogue"))
    before = wh.version(refresh=True)
    raw, reviews = _landed(spark, base)
    ingest_catalogue(wh, raw, reviews, dt.datetime.now().replace(microsecond=0))
    after = wh.version(refresh=True)
    return wh, (after if after > before else None)


def run_publisher_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The whole publishers table after a load appended the new names."""
    wh, _ = _catalogue_load(spark, base)
    return wh.read("publishers")


def run_developer_upsert(spark: SparkSession, base: str) -> DataFrame:
    wh, _ = _catalogue_load(spark, base)
    return wh.read("developers")


def run_genre_upsert(spark: SparkSession, base: str) -> DataFrame:
    wh, _ = _catalogue_load(spark, base)
    return wh.read("genres")


def run_games_append(spark: SparkSession, base: str) -> DataFrame:
    """The game rows a load appended (existing rows are not rewritten)."""
    wh, version = _catalogue_load(spark, base)
    if version is None:
        return spark.createDataFrame([], schemas.INPUT_SCHEMAS["games"])
    return wh.staged("games", version)


def run_game_genre_links(spark: SparkSession, base: str) -> DataFrame:
    """The bridge rows a load appended."""
    wh, version = _catalogue_load(spark, base)
    if version is None:
        return spark.createDataFrame([], schemas.INPUT_SCHEMAS["game_genres"])
    return wh.staged("game_genres", version)
