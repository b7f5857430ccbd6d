"""Parquet tables with atomic partition-level appends and overwrites."""

import uuid
from collections import Counter
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from reviewflow.sources.filesystem import glob_paths
from reviewflow.sources.journal import Journal


class PartitionedTable:
    """A single-writer table under ``path``, partitioned by the integer column ``part``.

    Each write goes to a new folder and is committed by a journal entry listing every partition's
    folders. An interrupted run therefore leaves the table unchanged, and read cost does not depend
    on the length of its history. Folders not referenced by the latest entry are obsolete.

    ``appends`` counts the appends to each partition. ``notes`` holds caller-defined metadata, which
    is committed together with the data.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._journal = Journal(spark, f"{path}/journal")
        self._adopt(
            self._journal.latest() or {"folders": [], "appends": [], "notes": {}}
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default."""
        selected = self.folders if partitions is None else partitions
        paths = [
            f"{self._path}/{name}"
            for part in selected
            for name in self.folders.get(part, ())
        ]
        df = self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if paths else df.limit(0)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append the rows of ``df`` to their partitions."""
        written = self._write(df)
        folders = {
            part: [*self.folders.get(part, ()), name] for part, name in written.items()
        }
        self._commit(folders, self.appends + Counter(written.keys()), notes)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        folders = {part: [name] for part, name in self._write(df).items()}
        self._commit(folders, self.appends, notes)

    def compact(self, max_folders: int) -> None:
        """Merge the folders of each partition that has more than ``max_folders``."""
        if fragmented := [
            part for part, names in self.folders.items() if len(names) > max_folders
        ]:
            self.replace(self.read(fragmented))

    def _write(self, df: DataFrame) -> dict[int, str]:
        name = f"rows/{uuid.uuid4().hex}"
        # Range partitioning writes a small partition as one file and splits a large one over tasks.
        repartitioned = df.repartitionByRange("part", xxhash64(*df.columns))
        output_df = repartitioned.withColumn("folder", col("part"))
        output_df.write.partitionBy("folder").parquet(f"{self._path}/{name}")
        paths = glob_paths(self._spark, f"{self._path}/{name}/folder=*")
        partitions = [int(path.rpartition("=")[2]) for path in paths]
        return {part: f"{name}/folder={part}" for part in partitions}

    def _commit(
        self, folders: dict[int, list[str]], appends: Counter, notes: dict
    ) -> None:
        entry = {
            "folders": list((self.folders | folders).items()),
            "appends": list(appends.items()),
            "notes": self.notes | notes,
        }
        self._journal.add(entry)
        self._adopt(entry)

    def _adopt(self, entry: dict[str, Any]) -> None:
        self.folders: dict[int, list[str]] = dict(entry["folders"])
        self.appends: Counter[int] = Counter(dict(entry["appends"]))
        self.notes: dict[str, Any] = entry["notes"]
