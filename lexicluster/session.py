"""Spark session settings and the shared working folder.

Iterative jobs cut their lineage with reliable checkpoints and keep restart
state in a folder that every executor can reach.  That folder is the one the
cluster names in ``spark.checkpoint.dir``; it is read from the session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: adaptive execution (runtime
# coalescing, skew splitting and broadcast conversion) and UTC timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "lexicluster",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``master`` is left to ``spark-submit`` when None.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared working folder and make sure checkpointing uses it.

    The folder is ``spark.checkpoint.dir`` of the session (or the parent of a
    folder set earlier with ``setCheckpointDir``), so a later application
    finds what an earlier one saved there.  Only a local-mode session, whose
    tasks all run on this machine, gets a fresh folder of its own when none
    is set; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # setCheckpointDir appends one folder per application.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="lexicluster-")
    sc.setCheckpointDir(root)
    return root


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared working folder."""
    return os.path.join(work_dir(spark), "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


def state_path(spark: SparkSession, name: str) -> str:
    """A stable path under the shared folder for state that must outlive the run."""
    return os.path.join(work_dir(spark), "state", name)


def materialize(df, name: str):
    """Compute ``df`` once into the shared folder and return it read back.

    Unlike an eager ``checkpoint()``, which computes an unpersisted input
    twice (once to count it, once to write it), this writes once.  The files
    survive executor loss and cut the lineage.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path names a folder; an error if nothing is there."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(target):
        raise FileNotFoundError(path)
    return fs.getFileStatus(target).isDirectory()


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever a file of a table is added, removed or written anew."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(target, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(found)).encode()).hexdigest()
