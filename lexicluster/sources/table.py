"""A Parquet table folder replaced version by version.

Plain Parquet cannot be rewritten while it is read, so a merge writes the
new state as the next version folder and readers take the latest complete
one.  A version counts once its writer's _SUCCESS marker exists, so a job
stopped mid-write leaves the previous version current.

A table with a key is laid out in buckets by the key's hash.  A merge then writes
only the buckets its changes fall into; the others stay where an earlier version
wrote them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 32
# Ends the folder name of a version that holds only the buckets a merge touched.
PARTIAL = "-merge"


class VersionedTable:
    """``buckets`` sets the layout of a new table with a ``key``; about 1 GB each is a good size.

    A table that exists keeps the number of buckets it was written with.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | None = None, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets

    def _folders(self, path: str) -> list[str]:
        """Names of what a folder holds, none if it does not exist."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []

    def _complete(self) -> dict[int, str]:
        """Folder name of each complete version, ascending."""
        names = [n for n in self._folders(self.path) if n.startswith("v=") and "_SUCCESS" in self._folders(os.path.join(self.path, n))]
        # A whole version outranks a merge of the same number, which it was written to replace.
        names.sort(key=lambda n: (n.removesuffix(PARTIAL), not n.endswith(PARTIAL)))
        return {int(n[2:].removesuffix(PARTIAL)): n for n in names}

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        return list(self._complete())

    def latest_version(self) -> int | None:
        done = self.versions()
        return done[-1] if done else None

    def version_path(self, version: int) -> str:
        return os.path.join(self.path, f"v={version:06d}")

    def bucket_paths(self, version: int | None = None) -> dict[str, str]:
        """Where the rows of each bucket are, as of a version; buckets without rows are left out."""
        found = {}
        for number, name in reversed(self._complete().items()):
            if version is None or number <= version:
                folder = os.path.join(self.path, name)
                for bucket in self._folders(folder):
                    if bucket.startswith("bucket="):
                        found.setdefault(bucket.removeprefix("bucket="), os.path.join(folder, bucket))
                if not name.endswith(PARTIAL):
                    break
        return found

    def _read_buckets(self, paths: list[str]) -> DataFrame:
        empty = self.spark.read.parquet(os.path.join(self.path, "schema"))
        return self.spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no complete version in {self.path}")
        if self.key is None:
            return self.spark.read.parquet(self.version_path(version))
        return self._read_buckets([*self.bucket_paths(version).values()])

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def _bucket(self, buckets: int) -> Column:
        """Names like 7-of-32, so that the layout can be told from the folders."""
        return F.concat(F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))

    def _write_buckets(self, df: DataFrame, buckets: int, path: str) -> None:
        (df.withColumn("bucket", self._bucket(buckets)).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").option("partitionOverwriteMode", "static").parquet(path))

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version (or as the given one, replacing it)."""
        version = self._next_version() if version is None else version
        if self.key is None:
            df.write.mode("overwrite").parquet(self.version_path(version))
        else:
            self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(os.path.join(self.path, "schema"))
            self._write_buckets(df, self.buckets, self.version_path(version))
        return version

    def merge(self, changes: DataFrame, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Commit ``apply(rows, changes)`` as the next version.

        With a key, ``apply`` gets only the rows of the buckets that ``changes`` fall into.
        It must keep every key it is given, a deleted one as a marked row, so that no
        bucket becomes empty.
        """
        if self.key is None:
            return self.commit(apply(self.read(), changes))
        paths, version = self.bucket_paths(), self._next_version()
        buckets = int(next(iter(paths)).split("-of-")[1]) if paths else self.buckets
        changes = changes.persist()
        # At most one row per bucket.
        touched = [row[0] for row in changes.select(self._bucket(buckets)).distinct().collect()]
        rows = self._read_buckets([paths[b] for b in touched if b in paths])
        self._write_buckets(apply(rows, changes), buckets, self.version_path(version) + PARTIAL)
        changes.unpersist()
        return version
