"""Path utilities for any file system Spark is configured to use (HDFS, object store, local)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration.

    Deleting and overwriting are not supported; only a :class:`TempPath` can be deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._spark = spark
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(jvm_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def copy_to(self, target: HadoopPath) -> None:
        """Copy this file to a path that does not exist yet."""
        copy = self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        delete_source = overwrite = False
        src_dst_args = self._system, self._path, target._system, target._path
        copy(*src_dst_args, delete_source, overwrite, self._system.getConf())

    def read_text(self) -> str:
        """Read the contents of a small metadata file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small metadata file, which must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def published(self) -> Iterator[HadoopPath]:
        """Yield a hidden sibling path for staging, and rename it to this path on success.

        This path is therefore either absent or complete, so a failed or interrupted run is safe
        to retry. An existing path raises ``FileExistsError`` and is never overwritten.
        """
        self.require_absent()
        staging = TempPath(
            HadoopPath(self._spark, self._path.getParent().toString()), "_draft"
        )
        try:
            yield staging
            self.require_absent()
            if not self._system.rename(staging._path, self._path):
                raise OSError(f"could not rename {staging} to {self}")
        finally:
            staging.remove()


class TempPath(HadoopPath):
    """A unique temporary path under a directory. It holds only data created by this run."""

    def __init__(self, parent: HadoopPath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def make_until_exit(self) -> None:
        """Create a directory at this path that is deleted when the application exits."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
