"""Folder operations on any Hadoop-compatible file system, using the Spark session's credentials."""

from __future__ import annotations

from contextlib import closing
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A reference to a folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._location).toString()

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._location)

    def contains(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the names of the files and subfolders in this folder."""
        if not self._files.exists(self._location):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def visible_names(self) -> list[str]:
        """List entry names, excluding the hidden ones that Spark readers ignore."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._entry(f".{name}.{uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.contains(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)


class OwnedFolder(Folder):
    """A new, uniquely named folder owned by this run. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str = "") -> None:
        self.name = prefix + uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the folder, or only the entry ``name`` if given."""
        self._files.delete(self._entry(name) if name else self._location, True)
