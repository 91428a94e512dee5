"""Small file-system helpers over Hadoop's FileSystem API.

Paths may be local, HDFS or object-store URIs; whatever the session's Hadoop
configuration can open works here.  Used for new-folder checks, renames
and listing the runs of the cell store.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; fails if ``dst`` exists.

    One step on HDFS and local disks, but not on object stores.  The check comes
    before the move, so two jobs must not write to the same ``dst`` at once.
    """
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    if fs.exists(jdst):
        raise FileExistsError(dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage that every
    executor can reach.  Only a local session with no setting gets a fresh
    temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="navscore-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder name under the scratch root."""
    return f"{scratch_root(spark)}/navscore/{label}-{uuid.uuid4().hex[:12]}"
