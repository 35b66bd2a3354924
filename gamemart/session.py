"""Session settings and the shared work folder that write-jobs use."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing, skew-join splitting),
# a fixed session time zone (all timestamps are zone-less), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "gamemart") -> SparkSession:
    """A session for local runs and tests; on a cluster, pass your own session to the jobs instead."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session; set a private one only when none is set.

    On a cluster `spark.checkpoint.dir` names a folder every executor can reach; jobs write their
    intermediate and output tables below it. A local session without the setting gets a fresh folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="gamemart-checkpoints-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of one job."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/gamemart/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def shuffle_partitions_for(spark: SparkSession, rows: int, rows_per_task: int) -> Iterator[int]:
    """Shuffle into enough partitions for `rows` while the block runs, never into fewer than the session does.

    A task then sorts or joins a bounded number of rows, however large the table is; adaptive execution
    merges partitions that turn out small. Only jobs that run inside the block are affected.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    partitions = max(int(before), -(-rows // rows_per_task))
    spark.conf.set(key, str(partitions))
    try:
        yield partitions
    finally:
        spark.conf.set(key, before)
