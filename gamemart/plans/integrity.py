"""Constraint checks for star tables stored as Parquet, which enforces none on write.

Each check returns its violations as rows so a load can refuse to write when any exist. Row
rules are evaluated in one scan per table (no shuffle); key checks are one aggregate per key;
foreign keys are anti-joins of child keys against parent keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamemart.operators.sales import distinct_sales
from gamemart.operators.skew import hot_keys, split_hot_join
from gamemart.session import work_folder
from gamemart.sources.tables import StarTables, load_star
from gamemart.sources.warehouse import Warehouse

# Delivered table names in check order; the sales feed is checked as delivered.
TABLES = ("publishers", "developers", "genres", "platforms", "countries", "games", "game_genres", "game_sales")

FIRST_COLUMN = {
    "publishers": "publisher_id", "developers": "developer_id", "genres": "genre_id", "platforms": "platform_id",
    "countries": "country_id", "games": "game_id", "game_genres": "game_id", "game_sales": "sale_id",
}

NOT_NULL = {
    "publishers": ["publisher_id", "name"],
    "developers": ["developer_id", "name"],
    "genres": ["genre_id", "name"],
    "platforms": ["platform_id", "name"],
    "countries": ["country_id", "name"],
    "games": ["game_id", "title"],
    "game_genres": ["game_id", "genre_id"],
    "game_sales": ["sale_id", "game_id", "platform_id", "country_id", "sale_date", "units_sold", "revenue_usd", "loaded_at"],
}
NON_NEGATIVE = {"game_sales": ["units_sold", "revenue_usd"]}
# Maximum lengths in characters, as declared for the warehouse columns.
MAX_LENGTH = {
    "publishers": {"name": 150, "country": 100},
    "developers": {"name": 150, "country": 100},
    "genres": {"name": 100},
    "platforms": {"name": 100, "company": 100},
    "countries": {"name": 100, "iso_code": 2, "region": 50},
    "games": {"title": 255},
}
# Inclusive numeric ranges.
RANGES = {"games": {"positive_review_pct": (0, 100)}, "platforms": {"revenue_cut_pct": (0, 100)}}

UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    *[(t, (FIRST_COLUMN[t],)) for t in TABLES if t != "game_genres"],
    ("game_genres", ("game_id", "genre_id")),
    *[(t, ("name",)) for t in ("publishers", "developers", "genres", "platforms", "countries")],
    ("games", ("steam_appid",)),
]

FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("games", "publisher_id", "publishers"),
    ("games", "developer_id", "developers"),
    ("game_genres", "game_id", "games"),
    ("game_genres", "genre_id", "genres"),
    ("game_sales", "game_id", "games"),
    ("game_sales", "platform_id", "platforms"),
    ("game_sales", "country_id", "countries"),
]


def _tables(db: StarTables) -> dict[str, DataFrame]:
    d = db.as_dict()
    d["game_sales"] = d.pop("sales")
    return d


def row_id(table: str) -> Column:
    """The first-column value as text; 'game_id,genre_id' for the bridge."""
    if table == "game_genres":
        return F.concat(F.col("game_id").cast("string"), F.lit(","), F.col("genre_id").cast("string"))
    return F.col(FIRST_COLUMN[table]).cast("string")


def _rules(table: str, columns: list[str]) -> list[tuple[str, str, Column]]:
    rules: list[tuple[str, str, Column]] = []
    for c in NOT_NULL.get(table, []):
        rules.append(("not_null", c, F.col(c).isNull()))
    for c in NON_NEGATIVE.get(table, []):
        rules.append(("non_negative", c, F.col(c) < 0))
    for c, limit in MAX_LENGTH.get(table, {}).items():
        if c in columns:
            rules.append(("max_length", c, F.char_length(F.col(c)) > limit))
    for c, (lo, hi) in RANGES.get(table, {}).items():
        if c in columns:
            rules.append(("range", c, (F.col(c) < lo) | (F.col(c) > hi)))
    return rules


def row_rule_violations(db: StarTables) -> DataFrame:
    """One row per input row and broken rule; a NULL value breaks only not_null."""
    parts = []
    for table, df in _tables(db).items():
        rules = _rules(table, df.columns)
        hits = F.array(*[
            F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, cond in rules
        ])
        parts.append(
            df.select(F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"), row_id(table).alias("row_id"))
            .select(F.lit(table).alias("table_name"), "h.rule", "h.column_name", "row_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_violations(db: StarTables) -> DataFrame:
    """Key values occurring in more than one row; NULL keys are never duplicates."""
    tables = _tables(db)
    parts = []
    for table, key in UNIQUE_KEYS:
        df = tables[table]
        present = F.lit(True)
        for c in key:
            present = present & F.col(c).isNotNull()
        dup = df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        parts.append(dup.select(
            F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
            F.concat_ws(",", *[F.col(c).cast("string") for c in key]).alias("key_value"), "occurrences",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_foreign_keys(db: StarTables) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent row."""
    tables = _tables(db)
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        parent_keys = tables[parent].select(F.col(FIRST_COLUMN[parent]).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        rows = tables[child].where(F.col(column).isNotNull())
        if child == "game_sales" and parent == "games":
            # Sale rows per game are skewed: spread the rows of hot games over several tasks.
            keys = parent_keys.withColumnRenamed("_k", column)
            orphans = split_hot_join(rows, keys, column, "left_anti", hot_keys(rows.select(column), column),
                                     salt_source="sale_id")
        else:
            orphans = rows.join(parent_keys, rows[column] == parent_keys["_k"], "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
            row_id(child).alias("row_id"), F.col(column).cast("bigint").alias("missing_id"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_audit(db: StarTables) -> DataFrame:
    """Violation counts per table, rule and column set."""
    rows = row_rule_violations(db).groupBy("table_name", "rule", F.col("column_name").alias("columns")).agg(
        F.count(F.lit(1)).alias("violations")
    )
    dups = duplicate_key_violations(db).groupBy("table_name", F.col("key_columns").alias("columns")).agg(
        F.count(F.lit(1)).alias("violations")
    ).select("table_name", F.lit("duplicate").alias("rule"), "columns", "violations")
    orphans = orphan_foreign_keys(db).groupBy("table_name", F.col("column_name").alias("columns")).agg(
        F.count(F.lit(1)).alias("violations")
    ).select("table_name", F.lit("orphan").alias("rule"), "columns", "violations")
    return rows.unionByName(dups).unionByName(orphans)


class IntegrityError(RuntimeError):
    """Raised by loads that refuse to write because checks found violations."""


def require_no_violations(violations: DataFrame, what: str) -> None:
    """Fail when the violations table is not empty; a load calls this before any write."""
    if not violations.isEmpty():
        sample = violations.limit(5).collect()
        raise IntegrityError(f"{what}: violations found, nothing written; first: {sample}")


AUDIT_SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in ("table_name", "rule", "columns")], T.StructField("violations", T.LongType())])


def store_audit(db: StarTables, wh: Warehouse) -> DataFrame:
    """Audit the tables and keep the result in the warehouse, where later loads look it up."""
    wh.commit({"integrity_audit": ("replace", integrity_audit(db))}, {"load": "integrity_audit"})
    return wh.read("integrity_audit", schema=AUDIT_SCHEMA)


def require_clean_audit(wh: Warehouse) -> None:
    """Fail when the warehouse's last audit found violations. A warehouse that was never audited passes."""
    if wh.paths("integrity_audit"):
        require_no_violations(wh.read("integrity_audit", schema=AUDIT_SCHEMA), "the last audit of this warehouse")


def dimension_readiness(db: StarTables) -> DataFrame:
    """Row counts of games, platforms and countries and whether each has rows."""
    counts = [db.games, db.platforms, db.countries]
    names = ["games", "platforms", "countries"]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in zip(names, counts)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "row_count", (F.col("row_count") > 0).alias("ready"))


def require_dimensions(db: StarTables) -> None:
    """Stop a fact load before it touches anything when a required dimension is empty."""
    for name, df in (("games", db.games), ("platforms", db.platforms), ("countries", db.countries)):
        if df.isEmpty():
            raise IntegrityError(f"{name} is empty; the sales fact is left unchanged")


def sales_totals(sales: DataFrame) -> DataFrame:
    """Distinct sales, units and revenue of a fact or feed, each sale once."""
    s = distinct_sales(sales, "units_sold", "revenue_usd")
    return s.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col("units_sold").cast("bigint")).alias("total_units"),
        F.sum("revenue_usd").cast("decimal(24,2)").alias("total_revenue"),
    )


@dataclass(frozen=True)
class DeleteResult:
    outcome: DataFrame
    games: DataFrame
    game_genres: DataFrame


def cascade_delete_games(db: StarTables, game_ids: DataFrame) -> DeleteResult:
    """Delete the requested games with their genre links; games with any sale are blocked.

    `game_ids` has a `game_id` column. Returns per requested id present in games its outcome and
    removed link count, and the games and bridge tables after the delete.
    """
    requested = game_ids.select("game_id").where(F.col("game_id").isNotNull()).distinct().join(
        db.games.select("game_id").distinct(), "game_id", "left_semi"
    )
    sold = db.sales.select("game_id").where(F.col("game_id").isNotNull()).distinct()
    blocked = requested.join(sold, "game_id", "left_semi").withColumn("_blocked", F.lit(True))
    flagged = requested.join(blocked, "game_id", "left").select(
        "game_id", F.coalesce(F.col("_blocked"), F.lit(False)).alias("_blocked")
    )
    deleted = flagged.where(~F.col("_blocked")).select("game_id")
    links = db.game_genres.join(deleted, "game_id", "left_semi").groupBy("game_id").agg(F.count(F.lit(1)).alias("_n"))
    outcome = flagged.join(links, "game_id", "left").select(
        "game_id",
        F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome"),
        F.when(F.col("_blocked"), F.lit(0)).otherwise(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("links_removed"),
    )
    return DeleteResult(
        outcome=outcome,
        games=db.games.join(deleted, "game_id", "left_anti"),
        game_genres=db.game_genres.join(deleted, "game_id", "left_anti"),
    )


def cascade_delete_genres(db: StarTables, genre_ids: DataFrame) -> StarTables:
    """Delete genres and their links; genres never block."""
    ids = genre_ids.select("genre_id").distinct()
    return db.with_tables(
        genres=db.genres.join(ids, "genre_id", "left_anti"),
        game_genres=db.game_genres.join(ids, "genre_id", "left_anti").select(*db.game_genres.columns),
    )


# ---------------------------------------------------------------- runners

def run_row_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    return row_rule_violations(load_star(spark, base))


def run_duplicate_key_violations(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_key_violations(load_star(spark, base))


def run_orphan_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return orphan_foreign_keys(load_star(spark, base))


def run_integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    """Audit the delivered tables and store the result in a warehouse over them; it then refuses loads."""
    return store_audit(load_star(spark, base), Warehouse.from_delivered(spark, base, work_folder(spark, "integrity_audit")))


def run_dimension_readiness(spark: SparkSession, base: str) -> DataFrame:
    return dimension_readiness(load_star(spark, base))


def run_sales_totals(spark: SparkSession, base: str) -> DataFrame:
    return sales_totals(load_star(spark, base).sales)


def run_game_cascade_delete(spark: SparkSession, base: str) -> DataFrame:
    """Purge the catalogue of every game nobody bought: request all games; sold ones are blocked.

    The delete is applied to a warehouse copy of the delivered tables (games and bridge rewritten).
    """
    wh = Warehouse.from_delivered(spark, base, work_folder(spark, "cascade_delete"), ["games", "game_genres"])
    db = load_star(spark, base).with_tables(games=wh.read("games"), game_genres=wh.read("game_genres"))
    result = cascade_delete_games(db, db.games.select("game_id"))
    outcome_path = f"{wh.root}/_outcome"
    result.outcome.write.parquet(outcome_path)
    wh.commit({"games": ("replace", result.games), "game_genres": ("replace", result.game_genres)}, {"load": "delete"})
    return spark.read.parquet(outcome_path)
