"""Spark session settings the ledger jobs are tuned for."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed ones (a single busy
# account can carry a large share of all postings).
LEDGER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Small tables get few tasks by coalescing; for large ones the number keeps the memory of a task in bounds.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task that reads postings sums them in memory, so it gets a part of a file that does not grow with the feed.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Marts have a folder per day.  A task keeps the files of all its days open, instead of sorting its rows by day first.
    "spark.sql.maxConcurrentOutputFileWriters": "200",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str | None = None, app: str = "saldo", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(LEDGER_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    # Checkpoints go when the plans that read them do.
    conf["spark.cleaner.referenceTracking.cleanCheckpoints"] = "true"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def apply_ledger_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable ledger settings to an existing session."""
    for k, v in LEDGER_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    Without that setting, a session on one machine gets a new temporary folder; a
    cluster is refused, since its executors could not see one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="saldo-shared-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor does not repeat the work."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of a query go when it ends.

    Otherwise they stay until the driver happens to collect its garbage.  For jobs of many queries that
    each store their result: these would hold the shuffles of all of them at once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
