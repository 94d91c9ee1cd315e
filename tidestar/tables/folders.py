"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        return [self._relative(status) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last matching path, if any, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return self._relative(statuses[len(statuses) - 1]) if statuses else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self.path, name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within this directory. Raise ``FileExistsError`` if the target exists."""
        target_path = self._path_of(self.path, new_name)
        self._files.mkdirs(target_path.getParent())
        if self.has(new_name) or not self._files.rename(
            self._path_of(self.path, name), target_path
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        target_path = self._path_of(self.path, name)
        temp_path = self._path_of(self.path, f".pending-{uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path_of(self.path, pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.path}/")


class OwnedFolder(Folder):
    """A new, uniquely named directory. This is the only kind that the library ever deletes.

    Only the run that created it holds this handle. When used as a context manager, the directory
    is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, subdir: str = "") -> None:
        """Recursively delete this directory or one of its subdirectories."""
        self._files.delete(self._path_of(f"{self.path}/{subdir}"), True)

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *error) -> None:
        self.remove()
