"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_type = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries."""
        if not self._system.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of entries matching a glob pattern."""
        statuses = self._system.globStatus(self._path_type(self._path, pattern))
        return [status.getPath().toString() for status in statuses or []]

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._path_type(self._path, name))

    def summary(self, name: str) -> str:
        """Return an entry's size, file count and modification time as a fingerprint for detecting rewrites."""
        entry_path = self._path_type(self._path, name)
        content = self._system.getContentSummary(entry_path)
        status = self._system.getFileStatus(entry_path)
        return f"{content.getLength()} bytes in {content.getFileCount()} files at {status.getModificationTime()}"

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._system.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 file without overwriting an existing one."""
        temp_path = self._path_type(self._path, f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"Could not create {name} in {self.path}")

    def remove(self) -> None:
        """Recursively delete the directory. Use only for scratch directories created by the running job."""
        self._system.delete(self._path, True)
