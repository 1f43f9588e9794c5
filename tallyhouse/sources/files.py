"""Basic file operations on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# By default, a file stream skips files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class StoragePath:
    """A path on shared storage, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def last_name(self, pattern: str) -> str | None:
        """Return the last child name in sort order that matches a glob pattern, or None."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def folder_names(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def move_to(self, target: StoragePath) -> None:
        """Rename this path, failing if ``target`` already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, text: str, drafts: StoragePath) -> None:
        """Create this file atomically via a temporary file in the staging directory ``drafts``."""
        temp_path = drafts / uuid.uuid4().hex
        temp_path.write_bytes(text.encode())
        temp_path.move_to(self)


class ManagedFolder(StoragePath):
    """A uniquely named directory owned by this library, which never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
