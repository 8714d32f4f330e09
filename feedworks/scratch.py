"""Scratch storage for intermediate results, kept in the shared ``spark.checkpoint.dir`` to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feedworks import storage
from feedworks.session import is_local_mode

_scoped_folders: ContextVar[list[storage.OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedworks-"))
    return spark.sparkContext.getCheckpointDir()


def new_owned_folder(spark: SparkSession, label: str) -> storage.OwnedFolder:
    """Return a unique folder under the scratch root. The caller may remove it before the current :func:`scope` exits."""
    folder = storage.OwnedFolder(
        spark,
        storage.qualify_path(spark, get_scratch_root(spark)),
        f"feedworks-{label}",
    )
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return new_owned_folder(spark, label).path


@contextmanager
def scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit. All reads from them must finish before then."""
    tracked_folders: list[storage.OwnedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def pin(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage and gives the planner the actual size instead of an estimate. To keep the table beyond
    the current :func:`scope`, pass a ``folder`` allocated outside that scope.
    """
    spark = df.sparkSession
    folder = folder or new_folder(spark, "pinned")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
