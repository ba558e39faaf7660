"""Folder operations backed by the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> "Folder":
        child = Folder(self.spark, f"{self.path}/{name}")
        child._hadoop_path_class, child._file_system = (
            self._hadoop_path_class,
            self._file_system,
        )
        return child

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system, including mounted shares."""
        return self._file_system.getUri().getScheme() == "file"

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in Spark's file listings."""
        return self._file_system.makeQualified(self._location).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        return sorted(self._entries())

    def suffixes(self, prefix: str) -> list[str]:
        """Return the suffixes of entry names that start with ``prefix``, such as partition values."""
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def numbers(self, prefix: str) -> list[int]:
        """Return the integer suffixes of entry names that start with ``prefix``, in ascending order."""
        return sorted(map(int, self.suffixes(prefix)))

    def file_sizes(self) -> list[int]:
        return [status.getLen() for status in self._entries().values()]

    def publish_as(self, target: "Folder") -> None:
        """Atomically rename this folder to ``target``. Do nothing if the target already exists."""
        if target.exists():
            return
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"Could not publish {self} as {target}")

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_folder = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_folder.create()
        self._file_system.deleteOnExit(temp_folder._location)
        return temp_folder

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique, hidden staging path inside this folder for unpublished output.

        The path is inside a temporary subfolder, and only that subfolder is deleted when the block exits.
        """
        staging_folder = self / f"_staging-{uuid.uuid4().hex}"
        staging_folder.create()
        try:
            yield staging_folder / "output"
        finally:
            self._file_system.delete(staging_folder._location, True)

    def _entries(self) -> dict:
        statuses = self._file_system.listStatus(self._location) if self.exists() else ()
        entries = {status.getPath().getName(): status for status in statuses}
        return {
            name: status
            for name, status in entries.items()
            if not name.startswith(("_", "."))
        }

    @cached_property
    def _hadoop_path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _location(self):
        return self._hadoop_path_class(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )
