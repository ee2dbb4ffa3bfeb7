"""Small-file and directory operations on any file system accessible to Spark."""

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def unique_child(self, prefix: str = "") -> "Location":
        return self / f"{prefix}{uuid.uuid4().hex}"

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._hadoop
        return fs.getFileStatus(path).isDirectory()

    def resolve(self) -> str:
        """Return the fully qualified URI of an existing path, independent of the working directory."""
        if not self.exists():
            raise FileNotFoundError(f"{self.path} does not exist")
        fs, path = self._hadoop
        return fs.makeQualified(path).toString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._hadoop
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        fs, path = self._hadoop
        fs.mkdirs(path)

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a unique subdirectory that is deleted when the application exits."""
        child = self.unique_child(prefix)
        fs, path = child._hadoop
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, if any."""
        fs, path = (self / pattern)._hadoop
        matches = fs.globStatus(path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        fs, path = self._hadoop
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, parent).unique_child(f"_{name}.")
        fs, path = temp_file._hadoop
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename atomically; raise ``FileExistsError`` rather than overwrite the target."""
        fs, destination = target._hadoop
        if fs.exists(destination):
            raise FileExistsError(f"{target.path} exists already")
        if not fs.rename(self._hadoop[1], destination):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    @cached_property
    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        """The JVM's ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
