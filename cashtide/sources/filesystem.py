"""File operations that Spark's readers and writers lack, for any file system that Spark supports."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def require(self, pattern: str) -> None:
        """Raise ``FileNotFoundError`` if the path or glob pattern has no matches."""
        if not self._fs.globStatus(self._path(pattern)):
            raise FileNotFoundError(f"no such file or folder: {pattern}")

    def is_file(self, path: str) -> bool:
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of ``path``."""
        return self._fs.makeQualified(self._path(path)).toString()

    def list_names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_marker(self, path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        if not self._fs.createNewFile(self._path(path)):
            raise FileExistsError(path)

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))


class NewFolder(FileSystem):
    """A new directory created and owned by this object. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self.path = path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path(self.path), True)
        self._fs.cancelDeleteOnExit(self._path(self.path))

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(self.path))
