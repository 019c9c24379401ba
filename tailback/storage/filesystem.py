"""Basic file operations on any file system available through the cluster's Hadoop configuration."""

import posixpath
import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not treat ``[1]`` or ``*`` as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a shared file system. Its methods never overwrite or delete existing files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        folder_path = self._hadoop_path(str(path))
        self._fs = folder_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(folder_path).toString()

    def child(self, *names: str) -> str:
        """Return the full path of an entry inside this folder."""
        return posixpath.join(self.path, *names)

    def create(self, name: str = "") -> None:
        """Create this folder, or a subfolder, if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, name: str = "") -> str | None:
        """Return the last entry of :meth:`names`, or None if there are no entries."""
        return max(self.names(name), default=None)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file; fail if it exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name; fail if the target exists."""
        target = self._at(name)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._at(staging_name), target
        ):
            raise FileExistsError(self.child(name))

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))


class NewFolder(Folder):
    """A uniquely named folder inside ``parent`` that this object creates, owns and may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, posixpath.join(parent, self.name))
        self.create()

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._at(""))

    def remove(self) -> None:
        """Delete the folder and its contents recursively."""
        self._fs.delete(self._at(""), True)
        self._fs.cancelDeleteOnExit(self._at(""))
