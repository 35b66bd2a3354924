"""Portable snapshots of the star tables: export in plain types with a manifest, restore typed.

A snapshot folder holds one sub-folder per written table and `_manifest`, written last, with
each table's position and row count. Tables are written parents first with rows ordered by
their first column (range-partitioned, sorted within partitions), in types any reader handles:
decimals as doubles, dates and times as ISO text, booleans as 0/1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gamemart import schemas
from gamemart.sources.tables import StarTables

SNAPSHOT_ORDER = ("publishers", "developers", "genres", "platforms", "countries", "games", "game_genres", "sales")

# Each snapshot table's typed schema; `sales` is the sales feed as delivered (with `loaded_at`).
SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    **{n: schemas.INPUT_SCHEMAS[n] for n in SNAPSHOT_ORDER if n != "sales"},
    "sales": schemas.INPUT_SCHEMAS["game_sales"],
}

# A task sorts at most about this many rows, so its memory doesn't grow with the table.
ROWS_PER_FILE = 1_000_000

MANIFEST_SCHEMA = "table_name string, position int, row_count bigint"


def _iso_timestamp(c: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', plus '.' and six digits when the microseconds are not zero."""
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), None).when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def to_portable_types(df: DataFrame) -> DataFrame:
    """Decimals to doubles, dates to 'yyyy-MM-dd', timestamps to ISO text, booleans to 1/0."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = _iso_timestamp(c)
        elif isinstance(f.dataType, T.BooleanType):
            c = F.when(c, 1).when(~c, 0).cast("int")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def from_portable_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Back to the typed schema: ISO text parsed, 0/1 to boolean, doubles to decimals of the original scale."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.to_date(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
        elif isinstance(f.dataType, T.BooleanType):
            c = c == 1
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _portable_schema(schema: T.StructType) -> T.StructType:
    out = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.DecimalType):
            t = T.DoubleType()
        elif isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            t = T.StringType()
        elif isinstance(t, T.BooleanType):
            t = T.IntegerType()
        out.append(T.StructField(f.name, t, True))
    return T.StructType(out)


def export_snapshot(tables: dict[str, DataFrame], path: str, fmt: str = "parquet", partitions: int | None = None) -> DataFrame:
    """Write the non-empty tables in snapshot order, then the manifest; returns the manifest.

    A table has `partitions` files, by default as many as its number of rows needs.
    """
    spark = next(iter(tables.values())).sparkSession
    manifest = []
    for name in SNAPSHOT_ORDER:
        df = tables.get(name)
        rows = 0 if df is None else df.count()
        if not rows:
            continue
        first = df.columns[0]
        n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), -(-rows // ROWS_PER_FILE))
        # Rows are sorted in their own types, which are much shorter than the portable text.
        ordered = df.repartitionByRange(n, F.col(first).asc_nulls_first()).sortWithinPartitions(F.col(first).asc_nulls_first())
        to_portable_types(ordered).write.mode("overwrite").format(fmt).option("header", "true").save(f"{path}/{name}")
        count = spark.read.schema(_portable_schema(df.schema)).format(fmt).option("header", "true").load(f"{path}/{name}").count()
        manifest.append((name, len(manifest) + 1, count))
    result = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    result.coalesce(1).write.mode("overwrite").json(f"{path}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{path}/_manifest")


def restore_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Typed tables from a snapshot folder; a table whose folder is absent comes back empty."""
    restored = {}
    for name in SNAPSHOT_ORDER:
        schema = SNAPSHOT_SCHEMAS[name]
        try:
            raw = spark.read.schema(_portable_schema(schema)).format(fmt).option("header", "true").load(f"{path}/{name}")
            restored[name] = from_portable_types(raw, schema)
        except AnalysisException:
            restored[name] = spark.createDataFrame([], schema)
    return restored


def star_as_snapshot_tables(db: StarTables) -> dict[str, DataFrame]:
    return {n: getattr(db, n) for n in SNAPSHOT_ORDER}


def restored_counts(restored: dict[str, DataFrame]) -> DataFrame:
    spark = next(iter(restored.values())).sparkSession
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in restored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "table_name string, row_count bigint")
