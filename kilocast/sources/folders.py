"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kilocast.session import get_shared_folder


class Folder:
    """A folder on a Hadoop file system. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        root = self._path(location)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(root).toString()

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[str]:
        """Yield a temporary path in the shared folder and delete it on exit. No other folders are ever deleted."""
        folder = cls(spark, f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}")
        try:
            yield folder.location
        finally:
            folder._files.delete(folder._path(folder.location), True)

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._child(name))

    def names(self, prefix: str, subfolder: str = ".") -> list[str]:
        """List the names of all entries that start with ``prefix``."""
        if not self.exists(subfolder):
            return []
        # Fetch the listing from the JVM as one string; a Py4J call per entry would be slow with many commits.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._child(subfolder))
        )
        listing = self._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return [name for name in names if name.startswith(prefix)]

    def numbers(self, prefix: str, subfolder: str = ".") -> list[int]:
        """List the numeric suffixes of all entries named ``<prefix><n>``, in ascending order."""
        suffixes = (name.removeprefix(prefix) for name in self.names(prefix, subfolder))
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a text file, failing if it already exists."""
        temp_path = self._path(
            self._child(name).getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"Could not create {self.location}/{name}")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _child(self, name: str):
        return self._path(f"{self.location}/{name}")
