"""Small-file operations on any file system that Spark supports."""

import uuid
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, supporting local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that don't share Spark's default file system."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return entry names in ascending order, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the greatest name matching ``pattern``. The sorted listing stays in the JVM, so it can be large."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_path = self._entry(f"_{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._entry(name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer created {self.path}/{name}")

    def create_temporary(self) -> Callable[[], object]:
        """Create the folder, which must not exist, and return a cleanup callback. It is also deleted on exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        return partial(self._files.delete, self._location, True)

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
