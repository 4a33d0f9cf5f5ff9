"""Small-file operations on any Hadoop-compatible file system (local, HDFS or an object store)."""

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the session's Hadoop file systems. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession):
        self._path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def resolve(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self.resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self.resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self.resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or directory. The destination must not already exist."""
        (fs, source), target = self.resolve(path), self._path_type(new_path)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"{path} couldn't be moved to {new_path}")

    def count_files(self, pattern: str) -> int:
        """Count the files matching a glob pattern, including files under matching directories."""
        fs, hadoop_path = self.resolve(pattern)
        matches = fs.globStatus(hadoop_path) or ()
        return sum(
            fs.getContentSummary(match.getPath()).getFileCount() for match in matches
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths matching a glob pattern."""
        fs, hadoop_path = self.resolve(pattern)
        return sorted(
            match.getPath().toString() for match in fs.globStatus(hadoop_path) or ()
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_bytes(self, path: str, offset: int, size: int) -> bytes:
        """Read up to ``size`` bytes from a file, starting at ``offset``."""
        fs, hadoop_path = self.resolve(path)
        stream = fs.open(hadoop_path)
        try:
            stream.seek(offset)
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def publish_json(self, path: str, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self.resolve(path)
        temp_path = self._path_type(
            posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"{path} was already published by another writer")
