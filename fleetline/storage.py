"""Where jobs keep their own tables, and a few file-system checks on them.

Jobs never use a machine-local folder: everything they write lives under the shared
folder the cluster names in ``spark.checkpoint.dir`` (the same folder RDD checkpoints
use), so a lost executor or a restarted driver finds it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return str(root).rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/fleetline/{job}/{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``, in order (none where nothing exists)."""
    fs, hpath = _fs_and_path(spark, pattern)
    return sorted(str(s.getPath()) for s in fs.globStatus(hpath) or [])


def is_committed(spark: SparkSession, path: str) -> bool:
    """A Spark write is complete once its ``_SUCCESS`` marker exists."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")

