"""Hadoop FileSystem helpers for HDFS, object stores and local disk."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on one of the session's Hadoop file systems. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __fspath__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._file_system().exists(self._location())

    def contains(self, name: str) -> bool:
        return (self / name).exists()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._location())
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the recursive size in bytes, or 0 if the folder is missing."""
        if not self.exists():
            return 0
        return self._file_system().getContentSummary(self._location()).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system().open((self / name)._location())
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        file_system = self._file_system()
        target = (self / name)._location()
        if file_system.exists(target):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = (self / f"_draft-{uuid.uuid4().hex}")._location()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not file_system.rename(temp_path, target):
            raise OSError(f"could not publish {self.path}/{name}")

    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self._location().getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Folder):
    """A uniquely named subfolder that the current run creates and can therefore safely delete."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")
        self._file_system().mkdirs(self._location())

    def remove(self) -> None:
        self._file_system().delete(self._location(), True)

    def remove_subfolder(self, name: str) -> None:
        self._file_system().delete((self / name)._location(), True)

    def remove_at_exit(self) -> None:
        self._file_system().deleteOnExit(self._location())
