"""List, read and write files from inside Spark tasks.

Spark's built-in file sources list on one machine, skip names that start with `_` or `.`, and fail
on colons. Arrow file systems accept any name. They support mounted folders, HDFS, S3, GCS and
Azure, and read credentials from the executor environment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyarrow import NativeFile, fs

from sessionmill.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def split_location(location: str, base_uri: str) -> tuple[str, str]:
    """Split a location into its store URI (`scheme://authority`) and absolute path.

    A location without a scheme, whether absolute or relative, is resolved against `base_uri`.
    """
    if match := re.fullmatch(
        r"([a-z][a-z0-9+.-]*):(?://([^/]*)|(?=/))(.*)", location, re.DOTALL
    ):
        return f"{match[1]}://{match[2] or ''}", match[3].rstrip("/")
    store_uri, folder = split_location(base_uri, "file:/")
    return store_uri, (
        location if location.startswith("/") else f"{folder}/{location}"
    ).rstrip("/")


class Store:
    """An Arrow file system wrapper. Paths are absolute and literal: no scheme, host or bucket."""

    def __init__(self, name: str) -> None:
        self._files, bucket = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", name) + "/"
        )
        self._bucket = bucket.rstrip("/")

    def path_of(self, entry: fs.FileInfo) -> str:
        return entry.path.removeprefix(self._bucket)

    def find(self, folder: str, segments: Sequence[str]) -> Iterator[fs.FileInfo]:
        """Yield entries under `folder` that match the path segments. `*` is the only wildcard."""
        if not any("*" in segment for segment in segments):
            entry = self._files.get_file_info(
                "/".join([self._bucket + folder, *segments]) or "/"
            )
            yield from [] if entry.type == fs.FileType.NotFound else [entry]
        elif "*" not in segments[0]:
            yield from self.find(f"{folder}/{segments[0]}", segments[1:])
        else:
            pattern = re.compile(
                ".*".join(map(re.escape, segments[0].split("*"))), re.DOTALL
            )
            for entry in self.children(folder):
                if not pattern.fullmatch(entry.base_name):
                    continue
                if len(segments) == 1:
                    yield entry
                elif entry.type == fs.FileType.Directory:
                    yield from self.find(self.path_of(entry), segments[1:])

    def children(self, folder: str, recursive: bool = False) -> list[fs.FileInfo]:
        full_path = self._bucket + folder or "/"
        if self._files.get_file_info(full_path).type != fs.FileType.Directory:
            return []
        return self._files.get_file_info(fs.FileSelector(full_path, True, recursive))

    def reader(self, path: str) -> NativeFile:
        return self._files.open_input_file(self._bucket + path)

    def writer(self, path: str) -> NativeFile:
        return self._files.open_output_stream(self._bucket + path, compression=None)


class StoreCache(dict[str, Store]):
    """A per-task cache of lazily opened stores, keyed by URI."""

    def __missing__(self, name: str) -> Store:
        return self.setdefault(name, Store(name))
