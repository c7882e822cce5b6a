"""Small-file operations on any file system accessible through the cluster's Hadoop configuration."""

import re
import uuid

from pyspark.sql import SparkSession


def exact_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or folder, identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._name = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme and without a trailing slash."""
        return self._files.makeQualified(self._path).toString()

    def resolved(self) -> str:
        """Return the fully qualified path, resolved through any mount table such as ``viewfs``."""
        if not self.exists():
            raise FileNotFoundError(self.qualified())
        return self._files.resolvePath(self._files.makeQualified(self._path)).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def child_names(self) -> list[str]:
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def read_bytes(self, max_bytes: int | None = None) -> bytes:
        """Read the whole file, or only its first ``max_bytes`` bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create the file with ``text`` as its content. It must not already exist."""
        temp_path = Location(self._spark, f"{self._name}.{uuid.uuid4().hex}.tmp")._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(self._name)


class UniqueFolder(Location):
    """A folder with a new, unique name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
