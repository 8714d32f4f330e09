"""Folder and metadata utilities for any file system available through the session's Hadoop configuration.

There is deliberately no function to delete an arbitrary path. Only an :class:`OwnedFolder` can be removed, and the only
way to get one is to create the folder.
"""

import json
import uuid
import warnings
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_STAGING = "_staging"

# These stores rename a folder file by file, so the rename is not atomic.
_OBJECT_STORES = ("s3:", "s3a:", "s3n:", "gs:", "wasb:", "wasbs:")


class OwnedFolder:
    """A folder that this process created, and may therefore remove."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self._path = join(parent, f"{label}-{uuid.uuid4().hex}")

    @property
    def path(self) -> str:
        return self._path

    def publish(self, target: str) -> None:
        """Rename the folder to ``target``, which must not exist."""
        _rename(self._spark, self._path, target)
        self._path = target

    def remove(self) -> None:
        file_system, hadoop_path = _resolve(self._spark, self._path)
        file_system.delete(hadoop_path, True)


def join(folder: str, *segments: str) -> str:
    """Join path segments, preserving the ``//`` of a URI."""
    if not folder:
        raise ValueError("a path can't be empty")
    return "/".join([str(folder).rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains any entry that Spark's readers would not skip as hidden."""
    return any(
        not name.startswith(("_", ".")) for name in list_child_names(spark, folder)
    )


def commit_folder(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> OwnedFolder:
    """Call ``write`` on a hidden staging folder, then rename it to ``target``. Atomic except on object stores."""
    parent = qualify_path(spark, target).rpartition("/")[0]
    if parent.startswith(_OBJECT_STORES):
        warnings.warn(
            f"{parent} has no atomic rename, so a crash can leave a write half done",
            stacklevel=2,
        )
    folder = OwnedFolder(spark, join(parent, _STAGING), "attempt")
    try:
        write(folder.path)
        folder.publish(target)
    except Exception:
        folder.remove()
        raise
    return folder


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the parsed contents of a small JSON file, or None if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def get_or_create_metadata(
    spark: SparkSession, path: str, compute: Callable[[], Any]
) -> Any:
    """Return the JSON value stored at ``path``, computing and writing it on the first call. It is never updated."""
    existing = read_metadata(spark, path)
    if existing is not None:
        return existing
    payload = json.dumps(compute())
    temp_path = join(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(payload.encode())
    finally:
        stream.close()
    _rename(spark, temp_path, path)
    return json.loads(payload)


def folder_id(spark: SparkSession, folder: str) -> str:
    """Return a persistent ID for the folder. A folder recreated at the same path gets a new ID."""
    return get_or_create_metadata(
        spark, join(folder, "_id.json"), lambda: str(uuid.uuid4())
    )


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, destination = _resolve(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(f"{target} already exists")
    if not file_system.rename(_resolve(spark, source)[1], destination):
        raise OSError(f"could not rename {source} to {target}")
    # If the target was created after the check above, Hadoop moves the source inside it and still reports success.
    if exists(spark, join(target, source.rpartition("/")[2])):
        raise FileExistsError(f"another writer created {target} at the same time")


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    # Without a trailing slash, Hadoop resolves a bare bucket such as s3a://name to a home directory inside it.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(join(path, ""))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
