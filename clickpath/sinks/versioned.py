"""Versioned, partitioned Parquet tables for idempotent upserts.

Plain Parquet has no MERGE, and a plan must never overwrite the files it
reads. A table therefore lives as ``<root>/v=<version>-<attempt>/part=<p>/``.
Version N holds only the partitions that changed in it and is written by one
Spark job into a fresh attempt folder; it counts once the job commit has
written that folder's ``_SUCCESS``. Nothing is ever overwritten or deleted:
a failed attempt is simply never read, and a replayed micro-batch finds its
version already committed and writes nothing (its content is determined by
version N-1 and the same input). Readers take, for every partition, the
newest committed version not above a given one.

Upsert tables rewrite whole changed partitions. Insert-only tables
(``append_only``) store just the new rows of each version and read the union
of all committed versions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL = "all"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_column: str | F.Column | None = None, append_only: bool = False,
                 rebalance: bool = True):
        self.spark = spark
        self.rebalance = rebalance
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_column = partition_column
        self.append_only = append_only
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())
        # The listing is read once and then kept up to date by this writer's
        # own writes, so a long-running stream does not re-list every version
        # for every read. A table has one writer at a time.
        self._versions: dict[int, str] | None = None
        self._parts: dict[str, list[str]] = {}

    def _names(self, path: str, prefix: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName()[len(prefix):] for s in self._fs.listStatus(p)
                if s.isDirectory() and s.getPath().getName().startswith(prefix)]

    def folders(self, prefix: str) -> list[str]:
        """Names of the root's folders that start with a prefix, without it."""
        return sorted(self._names(self.root, prefix))

    def _committed(self, folder: str) -> bool:
        return self._fs.exists(self._Path(f"{self.root}/{folder}/_SUCCESS"))

    def _committed_folders(self) -> dict[int, str]:
        """Version -> the folder of its first committed attempt."""
        if self._versions is None:
            found: dict[int, str] = {}
            for name in sorted(self._names(self.root, "v=")):
                version = int(name.split("-", 1)[0])
                if version not in found and self._committed(f"v={name}"):
                    found[version] = f"v={name}"
            self._versions = found
        return self._versions

    def committed_versions(self) -> list[int]:
        return sorted(self._committed_folders())

    def latest_version(self) -> int:
        return max(self.committed_versions(), default=-1)

    def _parts_of(self, folder: str) -> list[str]:
        if folder not in self._parts:
            self._parts[folder] = self._names(f"{self.root}/{folder}", "part=")
        return self._parts[folder]

    def paths(self, as_of: int | None = None, parts: Sequence[str] | None = None) -> list[str]:
        """Data folders making up the table as of a version."""
        wanted = None if parts is None else set(parts)
        if self.partition_column is None and not self.append_only:
            # The newest version is the whole table, also when it holds no rows.
            newest = max((v for v in self._committed_folders() if as_of is None or v <= as_of), default=None)
            folder = self._committed_folders().get(newest)
            return [f"{self.root}/{folder}/part={p}" for p in self._parts_of(folder)] if folder else []
        chosen: dict[str, list[str]] = {}
        for version, folder in sorted(self._committed_folders().items()):
            if as_of is not None and version > as_of:
                continue
            for part in self._parts_of(folder):
                if wanted is None or part in wanted:
                    chosen.setdefault(part, []).append(folder)
        out = []
        for part, folders in sorted(chosen.items()):
            keep = folders if self.append_only else folders[-1:]
            out.extend(f"{self.root}/{f}/part={part}" for f in keep)
        return out

    def read(self, as_of: int | None = None, parts: Sequence[str] | None = None) -> DataFrame:
        """The table as of a version (default: newest), optionally some partitions only."""
        return self._read_paths(self.paths(as_of, parts))

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.select([F.col(f.name) for f in self.schema.fields])

    def read_version(self, version: int, parts: Sequence[str] | None = None) -> DataFrame:
        """Only what one version wrote, optionally some partitions of it."""
        folder = self._committed_folders().get(version)
        found = self._parts_of(folder) if folder else []
        return self._read_paths([f"{self.root}/{folder}/part={p}" for p in found if parts is None or p in parts])

    def part_value(self) -> F.Column:
        if self.partition_column is None:
            return F.lit(ALL)
        if isinstance(self.partition_column, str):
            return F.col(self.partition_column).cast("string")
        return self.partition_column.cast("string")

    def write(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as ``version``: every partition it holds, in one job.

        For upsert tables ``df`` must hold the complete new content of each
        partition it touches; for append-only tables, just the new rows.
        Returns False, writing nothing, when the version is already committed.
        """
        if version in self._committed_folders():
            return False
        folder = f"v={version:012d}-{uuid.uuid4().hex[:8]}"
        rows = df.select([F.col(f.name) for f in self.schema.fields]).withColumn(
            "part", self.part_value())
        # Rebalancing by partition folder costs one shuffle of the written rows:
        # AQE coalesces small folders into one file each and splits a large
        # one (a hot day) across several writer tasks. Without it, every
        # upstream task writes its own file into each folder it holds rows of.
        if self.rebalance:
            rows = rows.hint("rebalance", "part")
        rows.write.mode("errorifexists").partitionBy("part").parquet(f"{self.root}/{folder}")
        if not self._committed(folder):
            raise RuntimeError(f"{self.root}/{folder} has no _SUCCESS marker after its write; "
                               "set mapreduce.fileoutputcommitter.marksuccessfuljobs to true")
        self._versions[version] = folder
        return True

    def write_stateful(self, batch: DataFrame, version: int) -> None:
        """Write a micro-batch of a stream that keeps state. When it is replayed its rows
        are stored already, but it has to run again for its state to be stored too."""
        if not self.write(batch, version):
            batch.write.format("noop").mode("overwrite").save()
