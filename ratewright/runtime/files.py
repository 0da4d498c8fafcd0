"""Directory and small-file operations on any file system accessible to Spark."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically everywhere."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or directory."""
        return self._system.getContentSummary(self._path).getLength()

    def listing(self) -> list[tuple[str, int, int]]:
        """Recursively list files as sorted (path, size, modification time in Unix milliseconds) tuples."""
        files = []
        for status in self._system.listStatus(self._path):
            path = status.getPath().toString()
            if status.isDirectory():
                files += Location(self._spark, path).listing()
            else:
                files.append((path, status.getLen(), status.getModificationTime()))
        return sorted(files)

    def set_modified(self, unix_seconds: int) -> None:
        self._system.setTimes(self._path, 1000 * unix_seconds, -1)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a temporary file and rename it into place, so readers never see a partial write."""
        temp_file = Location(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
