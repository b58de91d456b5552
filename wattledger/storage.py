"""Job storage: a durable workspace, and scratch tables in the cluster's shared folder.

All data is on a file system shared by every executor, so it survives executor loss.
This module only ever deletes markers and folders that it has just created.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Empty marker file that identifies a folder as job-owned. Spark's readers ignore it.
OWNER_MARKER = "_WATTLEDGER"


@dataclass(frozen=True)
class Workspace:
    """Root folder for job inputs, exports, tables and streaming checkpoints.

    Rerunning a job on the same workspace resumes or repeats it. Only one job may write to a
    workspace at a time.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Workspace:
        """Return the workspace at ``root``, which does not have to exist yet."""
        filesystem, path = _resolve_hadoop_path(spark, root)
        return cls(spark, filesystem.makeQualified(path).toString())

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> Workspace:
        """Return a new, empty workspace in the cluster's shared folder."""
        return cls.at(spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def table_path(self, name: str) -> str:
        """Return a durable table's path. ``tables`` uses the standard data directory layout."""
        return self.path("tables", f"{name}.parquet")

    def replaceable(self, subfolder: str, name: str) -> str:
        """Claim ``subfolder`` as job-owned and return a path in it that each run overwrites."""
        return f"{claim_folder(self.spark, self.path(subfolder))}/{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new table in this workspace and read it back to truncate lineage."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only on a single machine."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return f"file:{_get_local_temp_dir().name}"


@contextmanager
def scratch_space(
    spark: SparkSession, parent: str | None = None
) -> Iterator[Workspace]:
    """Yield a temporary workspace that is deleted on success and kept for debugging on failure."""
    workspace = Workspace.at(
        spark, f"{parent or get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )
    filesystem, folder = _resolve_hadoop_path(spark, workspace.root)
    filesystem.mkdirs(folder)
    yield workspace
    filesystem.delete(folder, True)


@contextmanager
def in_progress(spark: SparkSession, marker: str) -> Iterator[None]:
    """Create a marker file and delete it on success; a leftover one signals an interrupted run."""
    touch(spark, marker)
    yield
    filesystem, path = _resolve_hadoop_path(spark, marker)
    filesystem.delete(path, False)


def claim_folder(spark: SparkSession, folder: str) -> str:
    """Mark ``folder`` as job-owned if it is new or empty, then verify ownership and return it."""
    marker = f"{folder}/{OWNER_MARKER}"
    if not exists(spark, marker) and not list_folder(spark, folder):
        touch(spark, marker)
    require_owned_folder(spark, folder)
    return folder


def require_owned_folder(spark: SparkSession, folder: str) -> None:
    if not exists(spark, f"{folder}/{OWNER_MARKER}"):
        raise ValueError(f"{folder} was not made by a job, so no job will change it")


def touch(spark: SparkSession, marker: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, marker)
    filesystem.create(path, True).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    (filesystem, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.isFile(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names, or an empty list if missing. Intended for small folders."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wattledger-", ignore_cleanup_errors=True)
