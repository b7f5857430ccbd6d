"""Versioned Parquet tables, with one immutable directory per write."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewflow.sources.filesystem import glob_paths

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/version=(?P<number>\d+)_\w+)/_SUCCESS"
)


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as version directories under ``path``. Readers see only committed versions.

    Each write attempt uses a new directory and nothing is overwritten, so an interrupted write
    leaves the table unchanged. Concurrent writers are not supported.

    Use :meth:`latest` if each version is a full snapshot, and :meth:`read_all` if versions are
    incremental appends.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def versions(self) -> dict[int, str]:
        """Return a mapping from each committed version to its directory."""
        return self._folders("*")

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write the given version, or the next by default. Readers see one write per version."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        version_dir = f"{self.path}/version={version}_{uuid.uuid4().hex}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).parquet(version_dir)

    def read(self, version: int) -> DataFrame:
        """Read a single version."""
        return self._read_folders([self._folders(str(version))[version]])

    def latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there are no versions."""
        versions = self.versions()
        return self._read_folders([versions[max(versions)]] if versions else [])

    def read_all(self) -> DataFrame:
        """Read the union of all versions."""
        return self._read_folders(list(self.versions().values()))

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not folders:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(*folders).drop("version")

    def _folders(self, version_glob: str) -> dict[int, str]:
        markers = glob_paths(
            self.spark, f"{self.path}/version={version_glob}_*/_SUCCESS"
        )
        matches = filter(None, map(_SUCCESS_MARKER_PATTERN.fullmatch, markers))
        return {int(match["number"]): match["folder"] for match in matches}


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the latest snapshot of the versioned table at ``path`` and read it back."""
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.write(rows)
    return table.latest()
