"""Reading corpus tables, staging intermediate tables on shared storage, and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamemart.session import work_folder


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The corpus table `name` (`documents`, `labels`, `benchmark`, ...) of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor costs
    only its running tasks.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it (names differ in more than case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
