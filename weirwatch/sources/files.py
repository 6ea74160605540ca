"""Hadoop file system operations that Spark's readers and writers do not provide."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Some file systems overwrite the target on rename, so serialize renames at least within this process.
_RENAME_LOCK = threading.Lock()


class Files:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, failing if ``path`` already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a text file. Return False if ``path`` already exists."""
        with self.scratch_folder(path.rpartition("/")[0]) as folder:
            staging_path = f"{folder}/draft"
            self.write_bytes(staging_path, text.encode())
            is_published = (
                self._link(staging_path, path)
                if self._system.getScheme() == "file"
                else self._rename(staging_path, path)
            )
        if not (is_published or self.exists(path)):
            raise OSError(f"could not create {path}")
        return is_published

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents unless they exist."""
        self._system.mkdirs(self._path(path))

    def move_once(self, source: str, target: str) -> None:
        """Move a folder to ``target``, unless another process has already done so."""
        if self.exists(target):
            return
        self.make_folder(target.rpartition("/")[0])
        with suppress(Py4JJavaError):
            self._rename(source, target)
        if not self.exists(target):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder under ``parent`` and delete it if the block exits without an error."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(folder)
        yield folder
        self._system.delete(self._path(folder), True)

    def temporary_folder(self, parent: str) -> str:
        """Create a folder under ``parent`` and mark it for deletion on application exit."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    def _rename(self, source: str, target: str) -> bool:
        with _RENAME_LOCK:
            return not self.exists(target) and self._system.rename(
                self._path(source), self._path(target)
            )

    def _link(self, source: str, target: str) -> bool:
        """Try to create a hard link. Unlike a rename on a mounted disk, it cannot overwrite another process's file."""
        link, existing = (
            self._system.pathToFile(self._path(path)).toPath()
            for path in (target, source)
        )
        try:
            getattr(self._jvm, "java.nio.file.Files").createLink(link, existing)
        except Py4JJavaError:
            return False
        return True
