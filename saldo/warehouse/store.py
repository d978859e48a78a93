"""A warehouse of Parquet tables under one root folder.

Marts are partitioned by the slice a job replaces (a day, or a report
period), so replacing a slice rewrites only its partitions and readers of a
date range prune to it.  Parquet has no DELETE: a requested slice that held
rows and comes out empty is cleared by overwriting its partition with an empty frame.

A table that is refreshed as a whole has two folders.  A refresh fills the one that is not
in use and then switches to it, so readers see the old rows until the new ones are complete,
a stopped refresh changes nothing, and a plan may read the table it refreshes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from saldo.session import shared_dir
from saldo.warehouse.tables import TABLES, schema_of


def in_slices(parts: list[str], slices: list[dict]) -> Column:
    """Whether a row lies in one of the slices: a set lookup, whose cost does not grow with their number wherever the filter is pushed to."""
    if len(parts) == 1:
        return F.col(parts[0]).isin(*[s[parts[0]] for s in slices])
    return F.struct(*parts).isin(*[F.struct(*[F.lit(s[p]) for p in parts]) for s in slices])


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_shared_dir(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """A warehouse in the cluster-shared folder named by ``spark.checkpoint.dir``."""
        return cls(spark, f"{shared_dir(spark)}/{name or 'saldo-warehouse-' + uuid.uuid4().hex[:12]}")

    def create(self) -> "Warehouse":
        """Create every table that does not exist yet, empty and typed (schemas ds, dm, logs)."""
        for table, (cols, parts) in TABLES.items():
            try:
                self.spark.read.parquet(self.path(table))
            except AnalysisException:
                w = self.spark.createDataFrame([], schema_of(table)).write.mode("ignore")
                if parts:
                    w = w.partitionBy(*parts)
                w.parquet(self.path(table))
        return self

    def _file_system(self, path: str):
        """(file system, path) as Hadoop objects, for any store that Spark reaches."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        where = jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(conf), where

    def exists(self, path: str) -> bool:
        fs, where = self._file_system(path)
        return fs.exists(where)

    def _refreshes(self, table: str) -> int:
        """Completed refreshes of the whole table: each leaves an empty file named by its number."""
        fs, where = self._file_system(f"{self.root}/_refreshes/{table.lower()}")
        return max((int(f.getPath().getName()) for f in fs.listStatus(where)), default=0) if fs.exists(where) else 0

    def _folder(self, table: str, refresh: int) -> str:
        schema, name = table.lower().split(".")
        return f"{self.root}/{schema}/{name}{'.other' if refresh % 2 else ''}"

    def path(self, table: str) -> str:
        """The folder that holds the table now."""
        return self._folder(table, self._refreshes(table))

    @contextmanager
    def scratch(self, what: str) -> Iterator[str]:
        """A new folder for rows on their way into a table.

        It is removed once they are published; after a failure it stays, as it may
        hold the only whole copy.
        """
        path = f"{self.root}/_work/{what}-{uuid.uuid4().hex}"
        yield path
        fs, folder = self._file_system(path)
        fs.delete(folder, True)

    def read(self, table: str) -> DataFrame:
        """The table, or an empty frame of its schema when nothing was written yet."""
        cols, parts = TABLES[table]
        try:
            df = self.spark.read.schema(schema_of(table)).parquet(self.path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], schema_of(table))
        return df.select(*cols)

    def append(self, df: DataFrame, table: str) -> None:
        cols, parts = TABLES[table]
        out = df.select(*cols)
        w = (out.hint("rebalance", *parts) if parts else out).write.mode("append")
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(self.path(table))

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace a whole table, which stays readable until ``df`` is written; ``df`` may read it."""
        cols, parts = TABLES[table]
        new = self._refreshes(table) + 1
        out = df.select(*cols)
        w = (out.hint("rebalance", *parts) if parts else out).write.mode("overwrite").option("partitionOverwriteMode", "static")
        (w.partitionBy(*parts) if parts else w).parquet(self._folder(table, new))
        self._switch(table, new)

    def _switch(self, table: str, refresh: int) -> None:
        fs, done = self._file_system(f"{self.root}/_refreshes/{table.lower()}/{refresh}")
        if not fs.createNewFile(done):
            raise RuntimeError(f"{table} was refreshed by another job meanwhile")

    def replace_slices(self, df: DataFrame, table: str, slices: list[dict], gather: bool = True) -> None:
        """Replace the partitions named by ``slices`` (dicts of partition values) with ``df``.

        Partitions present in ``df`` are swapped in by dynamic overwrite; requested
        ones that held rows and got none are then cleared.  ``df`` may read the table.

        Rows of a slice are gathered before they are written, so that it gets few files.  Without
        ``gather`` each task writes a file per slice: for rows of many slices that
        come evenly out of a shuffle, and would cost another one as large as the table.
        """
        cols, parts = TABLES[table]
        wanted = {tuple(s[p] for p in parts) for s in slices}
        # The slices that got rows are gathered as a metric of the write itself.
        obs = Observation(f"slices-{uuid.uuid4().hex[:8]}")
        out = df.select(*cols).where(in_slices(parts, slices)).observe(obs, F.collect_set(F.struct(*parts)).alias("present"))
        if gather:
            # Rebalancing on the slice columns lets adaptive execution size the
            # written files: small slices share a task, a large one is split.
            out = out.hint("rebalance", *parts)
        path = self.path(table)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
        present = {tuple(r) for r in (obs.get.get("present") or [])}
        empty = self.spark.createDataFrame([], schema_of(table)).select(*[c for c in cols if c not in parts])
        for key in sorted(wanted - present):
            folder = "/".join([path, *(f"{p}={_part_value(v)}" for p, v in zip(parts, key))])
            if self.exists(folder):
                empty.write.mode("overwrite").parquet(folder)

    # ------------------------------------------------------------ audit logs

    def log_etl(self, dag_id: str, task_id: str, status: str, records: int,
                start: datetime | None, end: datetime | None) -> DataFrame:
        return self.log_etl_tasks(dag_id, [(task_id, status, records)], start, end)

    def log_etl_tasks(self, dag_id: str, tasks: list[tuple[str, str, int]], start: datetime | None, end: datetime | None) -> DataFrame:
        """Log (task, status, records) of each task; returns these rows."""
        rows = [(uuid.uuid4().hex, dag_id, task, start, end, status, int(records)) for task, status, records in tasks]
        df = self.spark.createDataFrame(rows, schema_of("logs.etl_log")).coalesce(1)
        self.append(df, "logs.etl_log")
        return df.select("task_id", "status", "records_processed")

    def log_process(self, process: str, status: str, days: list[date] | None, details: str) -> None:
        """One process-log row per day (or one row when ``days`` is None); details end with the day."""
        now = datetime.now()
        items = days if days is not None else [None]
        rows = [(uuid.uuid4().hex, process, now, status, f"{details}{d.isoformat() if d else ''}") for d in items]
        self.append(self.spark.createDataFrame(rows, schema_of("logs.process_log")).coalesce(1), "logs.process_log")


def _part_value(v) -> str:
    return v.isoformat() if isinstance(v, date) else str(v)
