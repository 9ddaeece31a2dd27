"""File utilities for any Hadoop-compatible file system available to Spark."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration, e.g. on HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri = self._files.makeQualified(self._to_path(path)).toString()

    def _child(self, name: str):
        return self._to_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or the given path under it, exists."""
        return self._files.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subdir))
        )

    def modified(self, name: str) -> datetime:
        """Return an entry's last modification time in UTC."""
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._child(name)).getModificationTime() / 1000,
            UTC,
        )

    def make(self, subdir: str) -> None:
        """Create a subdirectory and any missing parents."""
        self._files.mkdirs(self._child(subdir))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file. An existing file is never overwritten."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists.

        Concurrent callers can race and both succeed on file systems where rename overwrites, such as
        local disk or S3. HDFS rejects the second rename.
        """
        if self.exists(new_name):
            raise FileExistsError(f"{self.uri}/{new_name}")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri}")
