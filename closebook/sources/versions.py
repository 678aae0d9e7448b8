"""Commit log that tracks the current version of an output directory.

Jobs never overwrite output in place. They write to a new directory under `data/` and then commit a
small numbered JSON entry under `_versions/` that points to it. An interrupted job commits nothing,
so readers continue to see the previous version.
"""

import json
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version after this writer read the log."""


class VersionLog:
    """An output directory's commit log as of opening, on any file system that Spark supports.

    Attributes:
        number: The current version number, or 0 if nothing has been committed.
        entry: The current log entry, empty if nothing has been committed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.number = self._newest_number()
        self.entry: dict[str, Any] = self._load(self.number) if self.number else {}

    @property
    def folders(self) -> list[str]:
        """The active data directories, relative to the root."""
        return self.entry["folders"] if self.entry else []

    def new_data_folder(self) -> str:
        """Return a unique data directory path for the next version, relative to the root."""
        return f"data/v{self.number + 1:06d}-{uuid4().hex[:12]}"

    def subfolders(self, folder: str) -> list[str]:
        """List the immediate subdirectories of `folder`. All paths are relative to the root."""
        statuses = self._files.listStatus(self._path(f"{self.root}/{folder}"))
        return sorted(
            f"{folder}/{s.getPath().getName()}" for s in statuses if s.isDirectory()
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories left by earlier versions and interrupted runs.

        They are safe to delete once no job is using this output. The library never deletes them.
        """
        if not self.entry:
            raise FileNotFoundError(f"nothing has been published at {self.root}")
        if not self._files.exists(self._path(f"{self.root}/data")):
            return []
        in_use = {"/".join(folder.split("/")[:2]) for folder in self.folders}
        return [
            f"{self.root}/{name}"
            for name in self.subfolders("data")
            if name not in in_use
        ]

    def publish(self, entry: dict[str, Any]) -> None:
        """Commit `entry`, which must list its "folders", as the next version in a single rename."""
        temp_path = self._path(f"{self.root}/_versions/{uuid4().hex}.draft")
        commit_path = self._entry_path(self.number + 1)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise ConcurrentWriteError(
                f"{self.root} was changed by another job; run again"
            )
        self.number, self.entry = self.number + 1, entry

    def _entry_path(self, version: int) -> Any:
        return self._path(f"{self.root}/_versions/{version:012d}.json")

    def _newest_number(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._entry_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _load(self, version: int) -> dict[str, Any]:
        stream = self._files.open(self._entry_path(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
