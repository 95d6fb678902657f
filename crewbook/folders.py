"""File utilities built on the Hadoop FileSystem API, for any storage that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = path.rstrip("/")

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a subfolder's non-hidden entries in sorted order; empty if it doesn't exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Fails if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder. Fails if the destination already exists."""
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._at(old_name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")


class ManagedSubfolders(Folder):
    """A folder that allocates unique subfolder names and only deletes subfolders it allocated."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._handed_out: set[str] = set()

    def new_name(self, prefix: str) -> str:
        """Allocate a unique subfolder name and track it for cleanup."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._handed_out.add(name)
        return name

    def discard_all_but(self, retained_names: set[str]) -> None:
        """Delete the subfolders allocated by this instance, except those in `retained_names`."""
        for name in self._handed_out - retained_names:
            self._fs.delete(self._at(name), True)
        self._handed_out &= retained_names
