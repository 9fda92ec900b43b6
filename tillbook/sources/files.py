"""File system helpers built on the Hadoop FileSystem API, to support any location Spark can read."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder on one of the session's file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def signature(self) -> str:
        """Return a fingerprint that changes when files here are added, removed or rewritten."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return (
            f"{self.uri} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        entries = self._fs.listStatus(self._path, glob_filter)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def create(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"Could not create {self.path}")

    def new_folder(self, name: str) -> "OwnFolder":
        """Create a subfolder, failing if it already exists."""
        return OwnFolder(self.spark, f"{self.path.rstrip('/')}/{name}")


class OwnFolder(Location):
    """A folder created by this run. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(f"Could not make a new folder at {self.path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
