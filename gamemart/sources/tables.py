"""Typed reads of the delivered tables and the bundle of star tables the reports run on."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession

from gamemart import schemas
from gamemart.session import work_folder


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one delivered table with its declared schema; optionally project columns at the scan."""
    schema = schemas.INPUT_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once below the shared checkpoint folder and read it back, for steps that use it several times."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class StarTables:
    """The star schema as DataFrames.

    `sales` is the raw sales feed: each sale may arrive more than once (copies agree except
    `loaded_at`), so measures count each `sale_id` once via `operators.sales.distinct_sales`.
    """

    publishers: DataFrame
    developers: DataFrame
    genres: DataFrame
    platforms: DataFrame
    countries: DataFrame
    games: DataFrame
    game_genres: DataFrame
    sales: DataFrame

    def with_tables(self, **tables: DataFrame) -> "StarTables":
        return replace(self, **tables)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_star(spark: SparkSession, base: str) -> StarTables:
    """Load the delivered catalogue, dimensions and sales feed found under `base`."""
    return StarTables(
        publishers=read_table(spark, base, "publishers"),
        developers=read_table(spark, base, "developers"),
        genres=read_table(spark, base, "genres"),
        platforms=read_table(spark, base, "platforms"),
        countries=read_table(spark, base, "countries"),
        games=read_table(spark, base, "games"),
        game_genres=read_table(spark, base, "game_genres"),
        sales=read_table(spark, base, "game_sales"),
    )
