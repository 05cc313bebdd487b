"""Path utilities for any file system Spark can read: HDFS, object stores or local disk."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path with the Hadoop file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _call(self, method: str, *args):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return getattr(
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()), method
        )(path, *args)

    def exists(self) -> bool:
        return self._call("exists")

    def make(self) -> Folder:
        """Create the folder if it does not exist."""
        if not self.exists():
            self._call("mkdirs")
        return self

    def mark(self, name: str) -> bool:
        """Create an empty marker file in the folder. Return False if it already exists."""
        return (self / name)._call("createNewFile")

    def write(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Fails if the file already exists."""
        stream = self._call("create", False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        return (
            sorted(entry.getPath().getName() for entry in self._call("listStatus"))
            if self.exists()
            else []
        )

    def files_through(self, pattern: str) -> list[str]:
        """Recursively list the files whose relative path has a component matching the glob ``pattern``."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        root = self.absolute_path()
        matches = set()
        fs = hadoop.Path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())
        glob_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
        while fs.globStatus(hadoop.Path(f"{glob_prefix}/*")):
            for entry in fs.globStatus(hadoop.Path(f"{glob_prefix}/{pattern}")):
                file_iter = fs.listFiles(entry.getPath(), True)
                while file_iter.hasNext():
                    matches.add(
                        file_iter.next().getPath().toUri().getPath()[len(root) + 1 :]
                    )
            glob_prefix += "/*"
        return sorted(matches)

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._call("makeQualified").toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._call("makeQualified").toString()

    def escaped_uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._call("makeQualified").toUri().toString()


class TempFolder(Folder):
    """A uniquely named temporary folder, created by this run and therefore safe for it to delete."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")
        self.make()

    def discard(self, first: str | None = None) -> None:
        """Delete the folder, starting with the marker file ``first`` so a partly deleted folder never looks valid."""
        if first:
            (self / first)._call("delete", False)
        self._call("delete", True)
