"""File system utilities that work with any Hadoop-compatible path."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern`` in ascending order."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path in sort order, or None. Only that path is fetched from the JVM."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().toString() if matches else None

    def copy(self, source: str, target: str) -> None:
        """Copy a small directory to a path that doesn't exist yet."""
        self._file_util.copy(
            *self._locate(source),
            *self._locate(target),
            False,
            False,
            self._configuration,
        )

    def summary(self, path: str) -> tuple[int, int] | None:
        """Return the file count and total bytes under ``path``, or None if it doesn't exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        content_summary = fs.getContentSummary(hadoop_path)
        return content_summary.getFileCount(), content_summary.getLength()

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Write ``value`` to a small JSON file, which must not already exist."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``target`` if the block succeeds.

        The single rename means readers never see a partial write. An existing target is never overwritten.
        """
        staging_path = posixpath.join(
            posixpath.dirname(target.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
        )
        fs, hadoop_staging_path = self._locate(staging_path)
        try:
            yield staging_path
            if self.exists(target) or not fs.rename(
                hadoop_staging_path, self._path_class(target)
            ):
                raise FileExistsError(
                    f"Could not publish {target}; is another job writing there?"
                )
        except Exception:
            fs.delete(hadoop_staging_path, True)
            raise

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
