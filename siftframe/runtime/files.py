"""Path operations on any file system that Spark can read: HDFS, an object store or local disk."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._path).isDirectory()

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._file_system.globStatus(self._path) or []
        ]

    def touch(self) -> None:
        """Create an empty file. Fails if the file already exists."""
        self._file_system.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete a directory recursively. Use only on directories created by this application."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._file_system.deleteOnExit(self._path)
