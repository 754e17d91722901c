"""File and directory operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy

from pyspark.sql import SparkSession

_PATH_END = "/\0"


class Location:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        child._path = self._new_path(child.path)
        return child

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system rather than HDFS or an object store."""
        return self._system.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        if not self.exists():
            self._system.mkdirs(self._path)

    def claim(self) -> Callable[[], object]:
        """Create the directory, which must not exist, and return a callback that deletes it.

        The callback is the only delete operation this class exposes.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        return lambda: self._system.delete(self._path, True)

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Create the directory, which must not exist, and delete it on exit."""
        cleanup = self.claim()
        try:
            yield self
        finally:
            cleanup()

    def names(self, hidden: bool = False) -> list[str]:
        """Return the sorted names of entries visible to Spark, or only the hidden ones if ``hidden`` is set."""
        if not self.exists():
            return []
        # Fetch all paths as one string, since a Py4J call per entry takes longer than the listing itself.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString(_PATH_END)
        )
        names = (path.rpartition("/")[2] for path in listing.split(_PATH_END) if path)
        return sorted(name for name in names if name.startswith(("_", ".")) == hidden)

    def move_to(self, target: "Location") -> None:
        """Move the file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")
