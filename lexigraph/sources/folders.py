"""Folder utilities for any Hadoop-compatible file system. This module never deletes data."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_COMPLETION_MARKER = "_COMPLETE"


class _HadoopPath:
    """A Hadoop ``Path`` and its ``FileSystem``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.store = self.path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    location = _HadoopPath(spark, path)
    return location.store.exists(location.path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    location = _HadoopPath(spark, path)
    return location.store.getContentSummary(location.path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    location = _HadoopPath(spark, folder)
    if not location.store.exists(location.path):
        return []
    return sorted(
        entry.getPath().getName() for entry in location.store.listStatus(location.path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    location = _HadoopPath(spark, folder)
    location.store.mkdirs(location.path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    require_new_outputs(spark, new_path)
    location = _HadoopPath(spark, path)
    if not location.store.rename(location.path, _HadoopPath(spark, new_path).path):
        raise OSError(f"could not rename {path} to {new_path}")


def require_inputs_exist(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``FileNotFoundError`` if any given path or glob has no matches."""
    for path in paths:
        if path is not None:
            location = _HadoopPath(spark, path)
            if not location.store.globStatus(location.path):
                raise FileNotFoundError(f"input does not exist: {path}")


def require_new_outputs(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast if any output path already exists or overlaps another."""
    for path in paths:
        if path is not None and exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")
    require_disjoint_outputs(spark, *paths)


def require_disjoint_outputs(spark: SparkSession, *paths: str | None) -> None:
    """Raise ``ValueError`` if any two output paths are identical or nested."""
    seen_folders: list[str] = []
    for path in filter(None, paths):
        location = _HadoopPath(spark, path)
        folder = location.store.makeQualified(location.path).toString() + "/"
        if any(
            folder.startswith(other) or other.startswith(folder)
            for other in seen_folders
        ):
            raise ValueError(f"output overlaps another output: {path}")
        seen_folders.append(folder)


@dataclass(frozen=True)
class VersionedFolders:
    """Versioned folders, such as ``<root>/<prefix>-00007``, that are visible only once committed.

    A folder is committed by a completion marker, which is written after the data and holds JSON
    metadata. A folder left uncommitted by an interrupted run is never read or modified; the next
    attempt writes to ``<prefix>-00007.1`` instead. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    prefix: str

    def complete(self, after: int = -1) -> dict[int, str]:
        """Map each committed version greater than ``after`` to its path, in ascending order."""
        return {
            version: path
            for version, path in self._attempts()
            if version > after and self._is_complete(path)
        }

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """Return the latest committed version and its path, optionally below ``before``."""
        for version, path in reversed(self._attempts()):
            if (before is None or version < before) and self._is_complete(path):
                return version, path
        return None

    def add(
        self, version_number: int, write_fn: Callable[[str], None], **metadata: Any
    ) -> str:
        """Write a new version folder with ``write_fn``, commit it and return its path."""
        retries = sum(version == version_number for version, _ in self._attempts())
        path = f"{self.root}/{self.prefix}-{version_number:05d}" + (
            f".{retries}" if retries else ""
        )
        write_fn(path)
        temp_marker = _HadoopPath(self.spark, f"{path}/{_COMPLETION_MARKER}.draft")
        stream = temp_marker.store.create(temp_marker.path, False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        rename(
            self.spark,
            f"{path}/{_COMPLETION_MARKER}.draft",
            f"{path}/{_COMPLETION_MARKER}",
        )
        return path

    def note(self, path: str) -> dict[str, Any]:
        """Return the metadata that ``add`` stored with a committed folder."""
        marker = _HadoopPath(self.spark, f"{path}/{_COMPLETION_MARKER}")
        stream = marker.store.open(marker.path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _attempts(self) -> list[tuple[int, str]]:
        pattern = re.compile(rf"{re.escape(self.prefix)}-(\d+)(?:\.\d+)?")
        matches = filter(
            None, map(pattern.fullmatch, list_child_names(self.spark, self.root))
        )
        return sorted((int(match[1]), f"{self.root}/{match[0]}") for match in matches)

    def _is_complete(self, path: str) -> bool:
        return exists(self.spark, f"{path}/{_COMPLETION_MARKER}")
