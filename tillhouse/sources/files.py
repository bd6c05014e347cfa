"""File utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute_path(self) -> str:
        return self._system.makeQualified(self._handle).toString()

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def modified_millis(self) -> int:
        return self._system.getFileStatus(self._handle).getModificationTime()

    def size_bytes(self) -> int:
        return self._system.getContentSummary(self._handle).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this directory that match the glob ``pattern``."""
        matches = self._system.globStatus((self / pattern)._handle) or ()
        return sorted(status.getPath().getName() for status in matches)

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._handle, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self) -> dict:
        """Read a small JSON metadata file, returning an empty dict if it is missing or empty."""
        return json.loads(self.exists() and self.read_text() or "{}")

    def write_note(self, metadata: dict) -> None:
        self.write_text(json.dumps(metadata))


def write_once(
    folder: Location, commit: str, write_fn: Callable[[str], bool | None]
) -> bool:
    """Idempotently write the subdirectory ``commit`` under ``folder`` and return whether this call wrote it.

    ``write_fn`` writes to a hidden temporary directory that is then renamed, so the commit is atomic for readers
    and a retry leaves committed files untouched. ``write_fn`` may return False to abort the commit.
    """
    target = folder / commit
    if target.exists():
        return False
    temp_dir = folder / f"_pending/{uuid.uuid4().hex}"
    try:
        if write_fn(temp_dir.path) is False:
            return False
        temp_dir.move_to(target)
        return True
    finally:
        temp_dir.remove()
