"""Versioned Parquet tables with all-or-nothing replacement.

Plain Parquet has no transactions, and overwriting a path that the same plan reads from
destroys it.  Each write of a table therefore goes to a new version folder
``<root>/<table>/v<seq>-<tag>``; Spark's commit protocol writes ``_SUCCESS`` into it
only after every file is in place.  Readers take the highest version that has
``_SUCCESS``, so they see the old rows or the new rows, never an empty or half-written
table.  The tag records the last batch a version holds (``b<batch>``) or that it came
from a full rebuild (``full``), which lets an interrupted load resume without applying a
batch twice.

One writer per table is assumed; old versions are left in place for readers that still
hold them, until :meth:`Warehouse.remove_versions` is called.  Paths are Hadoop URIs, so the same code runs on HDFS, S3 or a local disk.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelflow.specs import SCHEMAS

_VERSION = re.compile(r"^v(\d{6,})-(full|b(\d+))\Z")


@dataclass(frozen=True)
class TableVersion:
    table: str
    seq: int
    path: str
    batch: int | None  # last batch loaded into this version; None after a full rebuild


class Warehouse:
    """The silver tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(SCHEMAS if schemas is None else schemas)
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: dict[str, list[TableVersion]] = {}  # by this object, and not removed since

    # -- listing -------------------------------------------------------------------
    def _entries(self, table: str) -> list[tuple[int, str, int | None, bool]]:
        folder = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(folder):
            return []
        out = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            m = _VERSION.match(name)
            if not m or not status.isDirectory():
                continue
            path = f"{self.root}/{table}/{name}"
            done = self._fs.exists(self._Path(f"{path}/_SUCCESS"))
            out.append((int(m.group(1)), path, int(m.group(3)) if m.group(3) else None, done))
        return sorted(out)

    def versions(self, table: str) -> list[TableVersion]:
        """The complete versions of a table, oldest first."""
        return [TableVersion(table, seq, path, batch) for seq, path, batch, done in self._entries(table) if done]

    def current(self, table: str) -> TableVersion | None:
        """The newest complete version of a table, or None when it has none."""
        return next(reversed(self.versions(table)), None)

    def loaded_batch(self, table: str) -> int | None:
        v = self.current(table)
        return None if v is None else v.batch

    # -- reading and writing -------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """The table's current rows; an empty typed frame when it was never written."""
        schema = self.schemas[table]
        v = self.current(table)
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(v.path)

    def write(self, table: str, df: DataFrame, batch: int | None = None, partition_by: Sequence[str] = (),
              rows_per_file: int = 0) -> TableVersion:
        """Write ``df`` as the table's next version and make it current on success.

        ``df`` may read from the table's current version: the new rows go to a fresh
        folder, so the input stays intact.  If the job fails, the partial folder has no
        ``_SUCCESS`` and is never read; the next write takes a higher number.  Files hold
        one value of the columns ``partition_by`` and at most ``rows_per_file`` rows (0: any).
        """
        entries = self._entries(table)
        seq = (entries[-1][0] + 1) if entries else 1
        tag = "full" if batch is None else f"b{int(batch)}"
        path = f"{self.root}/{table}/v{seq:06d}-{tag}"
        schema = self.schemas.get(table)
        out = df.select(*schema.fieldNames()) if schema is not None else df
        writer = out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        version = TableVersion(table, seq, path, batch)
        self._written.setdefault(table, []).append(version)
        return version

    def remove_versions(self, table: str, before_batch: int) -> list[TableVersion]:
        """Delete superseded versions that hold a batch before ``before_batch``; returns them.

        Only versions that this object wrote are deleted, those of other runs never.  The
        current version stays, however old it is.  A version stops being complete before
        its files go, so nobody takes a half-deleted one for the table, and a removal
        that stopped part-way is finished by the next.
        """
        current = self.current(table)
        old = [v for v in self._written.get(table, []) if v != current and v.batch is not None and v.batch < before_batch]
        for version in old:
            self._fs.delete(self._Path(f"{version.path}/_SUCCESS"), False)
            self._fs.delete(self._Path(version.path), True)
            self._written[table].remove(version)
        return old

    def stage(self, label: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its lineage.

        Used where a result feeds several actions (statistics and a write): the work
        behind it runs once, and a lost executor re-reads files instead of recomputing.
        """
        entries = self._entries(f"_staging/{label}")
        seq = (entries[-1][0] + 1) if entries else 1
        path = f"{self.root}/_staging/{label}/v{seq:06d}-full"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def register_views(self, tables=None) -> dict[str, DataFrame]:
        """Expose the current version of each table as a temporary SQL view of its name."""
        frames = {}
        for t in tables or self.schemas:
            df = self.read(t)
            df.createOrReplaceTempView(t)
            frames[t] = df
        return frames
