"""Merges companies whose names differ only in case or white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamemart.functions.text import strip_unicode
from gamemart.plans.integrity import IntegrityError
from gamemart.session import work_folder
from gamemart.sources.tables import stage_table
from gamemart.sources.warehouse import Warehouse

COMPANY_KEYS = {"publishers": "publisher_id", "developers": "developer_id"}


def company_name_key(name: Column) -> Column:
    """What names of one company have in common: lower case, with single spaces between the words."""
    return strip_unicode(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def merged_companies(companies: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(`key`, surviving_id) of every company, and the table with survivors only.

    Of companies with alike names the one with the smallest id survives and keeps its name. Each other attribute
    that it lacks is the first that the merged ones have, by ascending id.
    """
    named = companies.withColumn("_alike", company_name_key(F.col("name")))
    others = [c for c in companies.columns if c not in (key, "name")]
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col(key))).alias(c) for c in others]
    groups = stage_table(named.groupBy("_alike").agg(F.min(key).alias("surviving_id"), F.min_by("name", key).alias("name"), *first), "alike_companies")
    survivors = groups.withColumnRenamed("surviving_id", key).select(*companies.columns)
    return named.select(key, "name", "_alike").join(groups.select("_alike", "surviving_id"), "_alike").select(key, "name", "surviving_id"), survivors


def merge_companies(wh: Warehouse) -> DataFrame:
    """Merge alike publishers and alike developers, and point their games at the survivors.

    Returns for every company as it was: table_name, company_id, name, surviving_id, and the number of its games. The
    three tables change in one commit, and only if no game would lose its company.
    """
    db = wh.star()
    games, changes, report = db.games, {}, []
    for table, key in COMPANY_KEYS.items():
        mapping, survivors = merged_companies(getattr(db, table), key)
        mapping = stage_table(mapping, f"merged_{table}")
        changes[table] = ("replace", survivors)
        moved = mapping.where(F.col(key) != F.col("surviving_id")).select(key, "surviving_id")
        games = games.join(moved, key, "left").withColumn(key, F.coalesce("surviving_id", key)).drop("surviving_id")
        used = db.games.groupBy(key).agg(F.count(F.lit(1)).alias("games"))
        report.append(mapping.join(used, key, "left").select(
            F.lit(table).alias("table_name"), F.col(key).alias("company_id"), "name", "surviving_id", F.coalesce("games", F.lit(0).cast("bigint")).alias("games")))
    out = stage_table(report[0].unionByName(report[1]), "company_merge")
    changes["games"] = ("replace", games.select(*db.games.columns))
    version = wh.stage(changes)

    after = wh.staged("games", version)
    for table, key in COMPANY_KEYS.items():
        # companies that games name and that exist: the merge may not change their number of games
        linked = lambda rows, companies: rows.join(companies.select(key), key, "left_semi").count()
        if linked(db.games, getattr(db, table)) != linked(after, wh.staged(table, version)):
            raise IntegrityError(f"games would lose their {table} in the merge; nothing was changed")
    wh.publish(version, {t: mode for t, (mode, _) in changes.items()}, {"load": "company_merge"})
    return out


def run_company_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge the companies of a warehouse over the delivered catalogue."""
    return merge_companies(Warehouse.from_delivered(spark, base, work_folder(spark, "company_merge")))
