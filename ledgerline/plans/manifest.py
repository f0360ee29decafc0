"""A list of the folders that make up a set of tables, replaced in a single step.

Tables that must change together are written to new folders first. They become current
when one small file, the next version of the list, is renamed into place; until then, and
if the writer stops before, every reader finds the previous folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "sequence bigint, table_name string, part string, path string"


@dataclass(frozen=True)
class Entry:
    """A folder that holds a table, or one part of it."""

    table_name: str
    part: str
    path: str


class Manifest:
    """The versions of the list in one folder; there is one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def create(self) -> None:
        """An empty list, unless there is one."""
        self.spark.createDataFrame([], SCHEMA).coalesce(1).write.mode("ignore").parquet(self.folder)

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.folder)

    def sequence(self) -> int:
        """The number of the current version; 0 for the empty list."""
        return self._versions().agg(F.max("sequence")).first()[0] or 0

    def entries(self) -> list[Entry]:
        rows = self._versions().where(F.col("sequence") == self.sequence()).collect()
        return [Entry(r.table_name, r.part, r.path) for r in rows]

    def replace(self, entries: list[Entry]) -> None:
        """Make these folders the current ones: one task writes one file."""
        number = self.sequence() + 1
        rows = [(number, e.table_name, e.part, e.path) for e in entries]
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)
