"""Hadoop FileSystem helpers that work on any storage Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob. A Spark read fails if any glob has no matches."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def list_glob_matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob."""
    filesystem, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a directory recursively."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getFileCount()


def count_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def get_working_folder(spark: SparkSession) -> str:
    """Return the URI of the working directory that Spark uses to resolve unqualified paths."""
    return _resolve_path(spark, ".")[0].getWorkingDirectory().toString()


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or a descendant of it. Either may omit the URI scheme."""

    def qualify_path(raw_path: str) -> str:
        filesystem, hadoop_path = _resolve_path(spark, raw_path)
        return filesystem.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(folder))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if they do not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Replace the suffix that Spark's writer gave to the output files in a directory."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    for status in filesystem.listStatus(hadoop_path):
        path = status.getPath().toString()
        if path.endswith(old_suffix):
            _, target = _resolve_path(spark, path.removesuffix(old_suffix) + new_suffix)
            if not filesystem.rename(status.getPath(), target):
                raise OSError(f"cannot rename {path}")


class ManagedFolder:
    """A new, uniquely named directory in `parent`. Only directories created here can be deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        path = f"{parent}/sessionmill-{uuid.uuid4().hex}"
        self._filesystem, self._location = _resolve_path(spark, path)
        if self._filesystem.exists(self._location) or not self._filesystem.mkdirs(
            self._location
        ):
            raise OSError(f"cannot create a new folder in {parent}")
        self.path: str = self._location.toString()

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory in `parent` that is deleted when the application exits."""
    folder = ManagedFolder(spark, parent)
    folder.remove_at_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory in `parent` that is deleted when the context exits."""
    folder = ManagedFolder(spark, parent)
    try:
        yield folder.path
    finally:
        folder.remove()
