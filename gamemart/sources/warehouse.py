"""A folder of star tables with all-or-nothing multi-table loads.

Layout under `root`:

    <table>/v=<version>/...   Parquet files written by one load
    _log/<version>/           one JSON record per committed load, written last

A table's rows are the union of the version folders named by the log since its last
`replace`. A load first writes all its version folders, then its log record; a load stopped
before the record is invisible, and re-running it rewrites the same version folders. Readers
only ever see whole loads. One writer per folder at a time is assumed (the log record for a
version is created with `errorifexists`, so a second writer fails instead of interleaving).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gamemart import schemas
from gamemart.sources.tables import StarTables

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("changes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("info", T.MapType(T.StringType(), T.StringType())),
    T.StructField("committed_at", T.StringType()),
])

# Schemas of the tables a warehouse holds; the fact keeps the feed's arrival time only in `game_sales`.
TABLE_SCHEMAS: dict[str, T.StructType] = {**schemas.INPUT_SCHEMAS, "sales": schemas.SALES}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list[dict] | None = None

    # ------------------------------------------------------------ reading

    def log(self, refresh: bool = False) -> list[dict]:
        """Committed load records in version order (a small metadata table).

        The records are cached by this object and refreshed after its own commits; pass
        `refresh=True` to pick up loads committed through another object.
        """
        if self._log is None or refresh:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log/*/*.json").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            self._log = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
        return self._log

    def version(self, refresh: bool = False) -> int:
        log = self.log(refresh)
        return log[-1]["version"] if log else 0

    def paths(self, table: str, log: list[dict] | None = None) -> list[str]:
        paths: list[str] = []
        for record in log if log is not None else self.log():
            change = (record["changes"] or {}).get(table)
            if change == "attach":
                paths = record["info"][f"path:{table}"].split("\n")
            elif change == "replace":
                paths = [self._folder(table, record["version"])]
            elif change == "append":
                paths.append(self._folder(table, record["version"]))
        return paths

    def read(self, table: str, schema: T.StructType | None = None, log: list[dict] | None = None) -> DataFrame:
        schema = schema or TABLE_SCHEMAS[table]
        paths = self.paths(table, log)
        if not paths:
            return self.spark.createDataFrame([], schema)
        own = [p for p in paths if p.startswith(f"{self.root}/{table}/")]
        outside = [p for p in paths if p not in own]
        parts = []
        if own:
            # The table folder is the base path, so version (and any data partition) folders are
            # partition levels; only the declared columns are kept.
            parts.append(self.spark.read.option("basePath", f"{self.root}/{table}").schema(schema).parquet(*own))
        parts.extend(self.spark.read.schema(schema).parquet(p) for p in outside)  # each may have partitions of its own
        df = parts[0].select(*schema.fieldNames())
        for p in parts[1:]:
            df = df.unionByName(p.select(*schema.fieldNames()))
        return df

    def star(self) -> StarTables:
        """The catalogue and dimensions with the delivered sales feed (`game_sales`) as `sales`."""
        log = self.log()
        names = ["publishers", "developers", "genres", "platforms", "countries", "games", "game_genres"]
        tables = {n: self.read(n, log=log) for n in names}
        return StarTables(**tables, sales=self.read("game_sales", log=log))

    def info(self, key: str) -> list[str]:
        """Values of one info field over all committed loads, in order."""
        return [r["info"][key] for r in self.log() if r["info"] and key in r["info"]]

    # ------------------------------------------------------------ writing

    def _folder(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:08d}"

    def stage(
        self,
        changes: dict[str, tuple[str, DataFrame]],
        partition_by: dict[str, list[str]] | None = None,
        on_written: Callable[[str], None] | None = None,
    ) -> int:
        """Write every changed table as a folder of the next version; nothing is visible yet.

        `changes` maps a table to ("append" | "replace", rows). `on_written(table)` is called
        after each table folder is complete. Returns the version to `publish`.
        """
        version = self.version(refresh=True) + 1
        for table, (mode, df) in changes.items():
            if mode not in ("append", "replace"):
                raise ValueError(f"unknown change {mode!r} for {table}")
            writer = df.write.mode("overwrite")
            if partition_by and table in partition_by:
                writer = writer.partitionBy(*partition_by[table])
            writer.parquet(self._folder(table, version))
            if on_written:
                on_written(table)
        return version

    def staged(self, table: str, version: int, schema: T.StructType | None = None) -> DataFrame:
        """Rows a staged (or committed) version wrote for one table."""
        schema = schema or TABLE_SCHEMAS[table]
        return self.spark.read.schema(schema).parquet(self._folder(table, version)).select(*schema.fieldNames())

    def publish(self, version: int, modes: dict[str, str], info: dict[str, str] | None = None) -> None:
        """Make a staged version visible by writing its log record."""
        record = [(version, modes, info or {}, dt.datetime.now(dt.timezone.utc).isoformat())]
        self.spark.createDataFrame(record, LOG_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_log/{version:08d}"
        )
        self._log = None

    def commit(
        self,
        changes: dict[str, tuple[str, DataFrame]],
        info: dict[str, str] | None = None,
        partition_by: dict[str, list[str]] | None = None,
        on_written: Callable[[str], None] | None = None,
    ) -> int:
        """Stage and publish in one step. Returns the version."""
        version = self.stage(changes, partition_by, on_written)
        self.publish(version, {t: m for t, (m, _) in changes.items()}, info)
        return version

    def compact(self, table: str, schema: T.StructType | None = None, partition_by: list[str] | None = None) -> int:
        """Rewrite a table's current rows as one new version, so reads list one folder instead of
        one per load. The new folder is separate from the ones read; older folders stay on disk
        and are no longer named by the log."""
        rows = self.read(table, schema=schema)
        return self.commit({table: ("replace", rows)}, {"load": "compact"},
                           partition_by={table: partition_by} if partition_by else None)

    def branch(self, root: str) -> "Warehouse":
        """A new warehouse at `root` that starts from this one's current tables, read in place.

        Loads into the branch stay invisible here until `adopt` takes over their result.
        """
        tables = {t for record in self.log() for t in record["changes"] or {}}
        return Warehouse.attach(self.spark, root, {t: "\n".join(paths) for t in tables if (paths := self.paths(t))})

    def adopt(self, branch: "Warehouse", tables: list[str], expected: int, info: dict[str, str] | None = None) -> int:
        """Switch readers of `tables` to the branch's current rows at once, in one log record.

        `expected` is the version that the branch started from; a load committed since then would be lost,
        so the switch is refused.
        """
        if self.version(refresh=True) != expected:
            raise RuntimeError("another writer committed to the warehouse meanwhile; the tables are unchanged")
        paths = {f"path:{t}": "\n".join(branch.paths(t)) for t in tables}
        self.publish(expected + 1, dict.fromkeys(tables, "attach"), {**(info or {}), **paths})
        return expected + 1

    @classmethod
    def empty(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A new warehouse at a folder that does not exist yet: version 0, no tables."""
        wh = cls(spark, root)
        spark.createDataFrame([(0, {}, {"load": "empty"}, dt.datetime.now(dt.timezone.utc).isoformat())],
                              LOG_SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{wh.root}/_log/{0:08d}")
        wh._log = None
        return wh

    @classmethod
    def create(cls, spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> "Warehouse":
        """A new warehouse whose first load holds a copy of the given tables."""
        wh = cls.empty(spark, root)
        wh.commit({name: ("replace", df) for name, df in tables.items()}, {"load": "initial"})
        return wh

    @classmethod
    def attach(cls, spark: SparkSession, root: str, paths: dict[str, str]) -> "Warehouse":
        """A new warehouse whose first version refers to existing Parquet tables in place (read-only
        sources are never written); later loads add their own version folders on top."""
        wh = cls.empty(spark, root)
        wh.publish(wh.version(refresh=True) + 1, {t: "attach" for t in paths},
                   {"load": "attach", **{f"path:{t}": p for t, p in paths.items()}})
        return wh

    @classmethod
    def from_delivered(cls, spark: SparkSession, base: str, root: str, names: list[str] | None = None) -> "Warehouse":
        """A warehouse starting from the delivered tables under `base`, referred to in place."""
        names = names or ["publishers", "developers", "genres", "platforms", "countries", "games", "game_genres"]
        return cls.attach(spark, root, {n: f"{base.rstrip('/')}/{n}.parquet" for n in names})
