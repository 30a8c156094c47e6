"""File operations backed by the Hadoop FileSystem API, using Spark's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Fail if it already exists."""
        temp_path = self._path.suffix(f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def create_temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        temp_dir = NewFolder(self, prefix)
        self._fs.mkdirs(temp_dir._path)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir.uri


class NewFolder(Location):
    """A directory with a newly generated unique name, making it the only kind safe to delete."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent._spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        if not self._fs.delete(self._path, True) and self.exists():
            raise OSError(f"cannot remove {self.uri}")
