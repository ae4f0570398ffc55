"""Hadoop FileSystem wrappers for file operations that the DataFrame API lacks."""

from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A file or folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._hadoop("fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final component of the path."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this folder now, but only if :meth:`make_temporary_folder` created it."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    def move_to(self, target: str) -> None:
        """Rename this file or folder."""
        if not self._files.rename(self._path, self._hadoop("fs.Path")(target)):
            raise OSError(f"could not move {self._path.toString()} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(
                self._hadoop("io.IOUtils").readFullyToByteArray(stream)
            ).decode()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file atomically by writing and renaming a temporary file."""
        temp_path = self._path.suffix(".draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        Location(self._spark, temp_path.toString()).move_to(self._path.toString())

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")
