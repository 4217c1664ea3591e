"""Wrappers for Hadoop FileSystem operations, which PySpark does not expose."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._path)

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._file_system.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file into a string."""
        stream = self._file_system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def parent(self) -> str:
        """Return the path of the parent folder."""
        return self._path.getParent().toString()

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two paths are equal or one contains the other."""
        self_prefix = self.uri.rstrip("/") + "/"
        other_prefix = other.uri.rstrip("/") + "/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def rename_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")


class TemporaryFolder(Folder):
    """A folder with a unique random name, so it holds no pre-existing data and is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        self._file_system.delete(self._path, True)
