"""A minimal wrapper around the Hadoop FileSystem API for table storage. It has no delete operations."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._path_class(self / name)

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def make(self, name: str) -> None:
        self._system.mkdirs(self._locate(name))

    def subfolders(self, name: str) -> list[str]:
        statuses = (
            self._system.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"Could not rename {self / name} to {new_name}.")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
