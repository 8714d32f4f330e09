"""Access to individual bucket objects from Spark tasks, through any file system that Arrow supports.

This module is pickled by value and imports nothing else from the library, so executors don't need the library installed.
"""

import hashlib
import io
import itertools
import os
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cached_property

from pyarrow import fs
from pyspark import cloudpickle

_CHUNK_BYTES = 8 << 20
_MAX_NAME_BYTES = 255
_PAGE_SIZE = 1000

# File extensions that Arrow uses to detect compression.
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".lz4", ".zst")

# A key is unsafe if Spark's readers would skip, misread or decompress its file, or a file system might reject it.
_UNSAFE_KEY_PATTERN = re.compile(
    r"""
    (^|/)([/_.~]|$)    # a name that is empty, hidden, or looks like the escape folder
    | [^ -~] | [:\\]   # a character that not every locale and URI can take
    | [^/]{200}        # a very long name
    | \.(gz|gzip|bz2|deflate|lz4|snappy|zstd?|_COPYING_)$
    """,
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
ESCAPE_FOLDER = "~"
_ESCAPED_NAME_LENGTH = 200


class ObjectStore:
    """A client for the objects under a root URI. Keys are paths relative to the root."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")

    def children(self, folder: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the root-relative path and metadata of each file and folder directly in ``folder``."""
        try:
            for info in self._entries(self._full_path(folder).rstrip("/")):
                if info.type in (fs.FileType.File, fs.FileType.Directory):
                    yield (
                        f"{folder}/{info.base_name}" if folder else info.base_name
                    ), info
        except FileNotFoundError:
            # A subfolder may be deleted during a listing, but a missing root is an error.
            if not folder:
                raise

    def key_of(self, path: str) -> str:
        return path

    def may_hold(self, folder: str, prefix: str) -> bool:
        """Return whether ``folder`` can contain keys that start with ``prefix``."""
        return prefix.startswith(f"{folder}/") or f"{folder}/".startswith(prefix)

    def info(self, key: str) -> fs.FileInfo | None:
        """Return the object's file metadata, or None if it does not exist."""
        for path in self._paths_of(key):
            info = self._file_system.get_file_info(self._full_path(path))
            if info.is_file:
                return info
        return None

    def read(self, key: str, decompress: bool = False) -> Iterator[bytes]:
        """Yield the object's content in chunks, optionally decompressing it based on the file extension."""
        compression = "detect" if decompress else None
        with self._file_system.open_input_stream(
            self._existing_path(key), compression=compression
        ) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def line_blocks(
        self, key: str, start: int, end: int
    ) -> Iterator[tuple[int, bool, bytes]]:
        """Yield blocks of the lines that begin in the byte range ``[start, end)``, so a file can be split across tasks.

        Each tuple holds the block's offset, whether only blank lines precede it, and its content. Compressed files are
        not splittable, so the range that starts at 0 reads the whole file.
        """
        path = self._existing_path(key)
        if not path.endswith(_COMPRESSED_EXTENSIONS):
            source = self._file_system.open_input_file(path)
        elif start == 0:
            source = self._file_system.open_input_stream(path)
            end = sys.maxsize
        else:
            return
        with io.BufferedReader(source) as stream:
            position, is_prefix_blank = 0, True
            while position < start and is_prefix_blank and (line := stream.readline()):
                position, is_prefix_blank = position + len(line), _is_blank(line)
            if position < start and not is_prefix_blank:
                position = stream.seek(start - 1) + len(stream.readline())
            while position < end and (
                block := stream.read(min(_CHUNK_BYTES, end - position))
            ):
                block += b"" if block.endswith(b"\n") else stream.readline()
                yield position, is_prefix_blank, block
                position, is_prefix_blank = position + len(
                    block
                ), is_prefix_blank and _is_blank(block)

    def versions(self, key: str) -> int:
        """Return the number of versions stored for this key."""
        return next(
            version
            for version in itertools.count()
            if not self.info(self.version_key(key, version + 1))
        )

    @staticmethod
    def version_key(key: str, version: int) -> str:
        """Return a version's storage key. Version 1 uses ``key`` itself; later ones use sibling ``version-N`` folders."""
        folder, separator, name = key.rpartition("/")
        return key if version <= 1 else f"{folder}{separator}version-{version}/{name}"

    def digest(self, key: str) -> bytes:
        hasher = hashlib.sha256()
        for chunk in self.read(key):
            hasher.update(chunk)
        return hasher.digest()

    def write(self, key: str, chunks: Iterable[bytes]) -> bytes:
        """Write an object atomically and return the SHA-256 digest of the bytes sent."""
        path = self._writable_path(key)
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        hasher = hashlib.sha256()
        try:
            with self._file_system.open_output_stream(
                temp_path, compression=None
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk)
                    hasher.update(chunk)
            self._file_system.move(temp_path, path)
        except OSError:
            with suppress(OSError):
                self._file_system.delete_file(temp_path)
            raise
        return hasher.digest()

    def _entries(self, folder: str) -> Iterator[fs.FileInfo]:
        """List a folder. Local listings are paginated; for other file systems Arrow only returns the full listing."""
        if self._file_system.type_name != "local":
            yield from self._file_system.get_file_info(fs.FileSelector(folder))
            return
        with os.scandir(folder) as entries:
            while page := [
                entry.path for entry in itertools.islice(entries, _PAGE_SIZE)
            ]:
                yield from self._file_system.get_file_info(page)

    def _existing_path(self, key: str) -> str:
        info = self.info(key)
        if info is None:
            raise FileNotFoundError(f"no object {key!r} in {self.uri}")
        return info.path

    def _paths_of(self, key: str) -> list[str]:
        """Return the key's candidate paths. Invalid keys, such as those that escape the root or name a folder, have none."""
        segments = key.split("/")
        too_long = self._has_folders and any(
            len(segment.encode()) > _MAX_NAME_BYTES for segment in segments
        )
        return (
            []
            if too_long
            or "\0" in key
            or any(segment in ("", ".", "..") for segment in segments)
            else [key]
        )

    def _writable_path(self, key: str) -> str:
        for path in map(self._full_path, self._paths_of(key)):
            if not self._has_folders:
                return path
            with suppress(FileExistsError, NotADirectoryError):
                self._file_system.create_dir(path.rpartition("/")[0])
                if self._file_system.get_file_info(path).type != fs.FileType.Directory:
                    return path
        raise OSError(f"{self.uri} has no place for the key {key!r}")

    def _full_path(self, path: str) -> str:
        return f"{self._connection[1]}/{path}"

    @property
    def _has_folders(self) -> bool:
        """Whether the file system is hierarchical: parent folders must exist, and a file can't share a folder's path."""
        return self._file_system.type_name in ("local", "hdfs")

    @property
    def _file_system(self) -> fs.FileSystem:
        return self._connection[0]

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), os.path.normpath(
                "/" + self.uri.removeprefix("file:").lstrip("/")
            )
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.uri))


class WorkingObjectStore(ObjectStore):
    """The object store for a working bucket, with support for arbitrary keys and deletes.

    Regular keys map directly to paths. Unsafe keys, and keys that collide with another key's folder, are hex-encoded
    and stored under ``~/``.
    """

    def key_of(self, path: str) -> str:
        if not path.startswith(f"{ESCAPE_FOLDER}/"):
            return path
        return bytes.fromhex(path.replace(ESCAPE_FOLDER, "").replace("/", "")).decode()

    def may_hold(self, folder: str, prefix: str) -> bool:
        return folder.partition("/")[0] == ESCAPE_FOLDER or super().may_hold(
            folder, prefix
        )

    def children(self, folder: str) -> Iterator[tuple[str, fs.FileInfo]]:
        """List a folder, excluding temporary files from interrupted writes, which are the only hidden files here."""
        return (
            (path, info)
            for path, info in super().children(folder)
            if not info.base_name.startswith(".")
        )

    def put(self, key: str, content: bytes) -> None:
        try:
            self.write(key, [content])
        except IsADirectoryError:
            # A concurrent task created a folder at this path, so the retry uses the escaped path.
            self.write(key, [content])

    def remove(self, key: str) -> None:
        info = self.info(key)
        if info is not None:
            with suppress(FileNotFoundError):
                self._file_system.delete_file(info.path)

    def _paths_of(self, key: str) -> list[str]:
        hex_key = key.encode().hex()
        segments = [
            hex_key[i : i + _ESCAPED_NAME_LENGTH]
            for i in range(0, len(hex_key), _ESCAPED_NAME_LENGTH)
        ]
        escaped_path = f"{ESCAPE_FOLDER}/{'/'.join(segments)}{ESCAPE_FOLDER}"
        return (
            [escaped_path] if _UNSAFE_KEY_PATTERN.search(key) else [key, escaped_path]
        )


def _is_blank(content: bytes) -> bool:
    return not re.search(
        rb"[^\x00-\x20]", content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}".encode())
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
