"""Directory utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 256 << 30


def file_stream(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for all new files, limiting batches to `files_per_batch` if set, else `MAX_BATCH_BYTES`.

    Overrides `maxFileAge` because, by default, Spark skips files more than a week older than the newest one.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.schema(schema).options(maxFileAge="36500d", **rate_limit)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark matches `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A minimal Hadoop FileSystem wrapper for the small-file operations that tables need. It never deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.url: str = self._files.makeQualified(self._path).toString()

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def modified_at(self, name: str) -> int:
        return self._files.getFileStatus(self._child(name)).getModificationTime()

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in the directory or a subdirectory, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subdir))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write to a hidden temporary file and rename it, so that readers never see a partial write."""
        temp_name = f".{uuid4().hex}"
        self.create(temp_name, text)
        self._files.mkdirs(self._child(name).getParent())
        if not self._files.rename(self._child(temp_name), self._child(name)):
            raise OSError(f"could not publish {name} in {self._path}")

    def _child(self, name: str) -> JavaObject:
        return self._path_type(self._path, name)
