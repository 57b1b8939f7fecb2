"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path bound to the file system resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def data_files(self, limit: int) -> list[str]:
        """Recursively list the data files Spark would read, stopping after ``limit`` files."""
        if not self.exists():
            return []
        files = []
        entries = self._fs.listStatusIterator(self._path)
        while len(files) < limit and entries.hasNext():
            entry = entries.next()
            if entry.getPath().getName().startswith(("_", ".")):
                continue
            path = entry.getPath().toString()
            child = SharedPath(self._spark, path)
            files += [path] if entry.isFile() else child.data_files(limit - len(files))
        return files

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a new file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another job")

    def move_to(self, path: str) -> None:
        """Move to ``path``, which must not exist, creating parent directories as needed."""
        target = SharedPath(self._spark, path)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self._path.toString()} to {path}")

    def delete_on_exit(self) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)

    def delete(self) -> None:
        """Recursively delete a directory created by this run."""
        if not self._fs.delete(self._path, True):
            raise OSError(f"could not delete {self._path.toString()}")
