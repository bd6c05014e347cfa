"""Exactly-once writes of named file batches to a directory.

Files are named after their batch and stored in a flat layout. With a subdirectory per batch, every reader and every
trigger of a downstream stream would have to list each subdirectory.
"""

import re
import uuid
from collections.abc import Callable
from itertools import count, takewhile

from tillhouse.sources.files import Location


class BatchFolder:
    """A directory of committed batches whose file names end in ``suffix``."""

    def __init__(self, folder: Location, suffix: str):
        self.folder, self.suffix = folder, suffix

    def add_once(self, commit: str, write_fn: Callable[[str], bool | None]) -> bool:
        """Idempotently write the batch ``commit`` using ``write_fn(path)`` and return whether this call wrote it.

        Renaming the fully written directory is the commit point. Its files are then published one at a time, and
        a retry completes an interrupted publish. ``write_fn`` may return False to abort the batch.
        """
        if self._file(commit, 0).exists():
            return False
        staging_dir = self._staged() / commit
        if staging_dir.exists():
            self._publish(commit)
            return False
        temp_dir = self._staged() / f"_{uuid.uuid4().hex}"
        try:
            if write_fn(temp_dir.path) is False:
                return False
            temp_dir.move_to(staging_dir)
        finally:
            temp_dir.remove()
        self._publish(commit)
        staging_dir.remove()
        return True

    def finish_interrupted(self) -> None:
        for commit in self._staged().names("[^_]*"):
            self._publish(commit)

    def paths(self, commit: str) -> list[str]:
        return [
            file.path
            for file in takewhile(
                Location.exists, (self._file(commit, index) for index in count())
            )
        ]

    def commit_of(self, path: str) -> str | None:
        match = re.search(rf"/batch-([^/]+)\.\d+{re.escape(self.suffix)}$", path)
        return match and match[1]

    def _publish(self, commit: str) -> None:
        """Publish staged files in reverse order, so file 0 marks a complete batch and indexes are stable on retry."""
        staging_dir = self._staged() / commit
        for index, name in reversed(list(enumerate(staging_dir.names("part-*")))):
            (staging_dir / name).move_to(self._file(commit, index))

    def _file(self, commit: str, index: int) -> Location:
        return self.folder / f"batch-{commit}.{index}{self.suffix}"

    def _staged(self) -> Location:
        return self.folder / "_staged"
