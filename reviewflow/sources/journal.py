"""A journal for atomic updates to a small state record, stored as numbered JSON files."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from reviewflow.sources.filesystem import exists, read_small_file, write_small_file


@dataclass(frozen=True)
class Journal:
    """A single-writer, append-only log under ``path`` whose latest entry is the current state.

    Entries are numbered consecutively, so the latest is found by exponential search and the folder
    is never listed, regardless of how many entries it has.
    """

    spark: SparkSession
    path: str

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        if not (count := self.count()):
            return None
        return json.loads(read_small_file(self.spark, self._file(count)))

    def add(self, entry: dict[str, Any]) -> None:
        """Append ``entry``, making it the current state."""
        write_small_file(
            self.spark, self._file(self.count() + 1), json.dumps(entry).encode()
        )

    def count(self) -> int:
        """Return the number of entries."""
        last_found, step = 0, 1
        while exists(self.spark, self._file(last_found + step)):
            last_found, step = last_found + step, 2 * step
        while step := step // 2:
            if exists(self.spark, self._file(last_found + step)):
                last_found += step
        return last_found

    def _file(self, number: int) -> str:
        return f"{self.path}/{number}.json"
