"""File and directory utilities for any Hadoop-compatible file system accessible to Spark."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for listing, renaming and small JSON files."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def absolute(self, path: str) -> str:
        """Return the absolute path without the scheme or host."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's children, or an empty list if it is missing."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, source_path = self.locate(source)
        if self.exists(target) or not fs.rename(source_path, self._path(target)):
            raise FileExistsError(f"Cannot rename {source} to {target}")

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, record: Any) -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()


class ScratchDirectory:
    """A uniquely named temporary directory. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        self._system, self._made = HadoopFileSystem(spark).locate(self.path)
        self._system.mkdirs(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._made)


class CommitLog:
    """A single-writer log of numbered JSON commits. The latest commit holds the current state.

    Commits are published by rename, so readers never see a partial one. Writing data to a new
    directory and then committing that directory's name therefore replaces the data atomically.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._files = HadoopFileSystem(spark)
        self._folder = log_dir

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def _length(self) -> int:
        """Count commits by binary search, as a stream's log grows too large to list every batch."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._path(version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )

    def latest(self) -> dict | None:
        num_commits = self._length()
        return (
            self._files.read_json(self._path(num_commits - 1)) if num_commits else None
        )

    def append(self, commit: dict) -> None:
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        self._files.write_json(temp_path, commit)
        self._files.rename(temp_path, self._path(self._length()))
