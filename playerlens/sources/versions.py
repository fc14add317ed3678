"""Tables that jobs replace and later runs continue from.

Plain Parquet can't be changed in place, so every change writes the whole new
table as a folder of its own, which appears in one step. Readers take the
newest version. A version's name holds the id of the run that made it, so a
run that is repeated after a crash finds its work done and changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playerlens.sources.files import child_dirs, publish


class VersionedTable:
    """The table under ``root``; before its first change it is what ``first`` reads."""

    def __init__(self, spark: SparkSession, root: str, first: Callable[[], DataFrame]):
        self.spark, self.root, self.first = spark, root.rstrip("/"), first

    def _versions(self) -> list[str]:
        return sorted(name for name in child_dirs(self.spark, self.root) if name.startswith("v-"))

    def read(self) -> DataFrame:
        versions = self._versions()
        return self.spark.read.parquet(f"{self.root}/{versions[-1]}") if versions else self.first()

    def applied(self, run_id: str) -> bool:
        return any(name.split("-", 2)[2] == run_id for name in self._versions())

    def replace(self, change: Callable[[DataFrame], DataFrame], run_id: str | None = None) -> DataFrame:
        """Write ``change`` of the current table as the new version, once per ``run_id``."""
        if run_id is None or not self.applied(run_id):
            number = len(self._versions()) + 1
            hidden = f"{self.root}/_writing-{uuid.uuid4().hex}"
            change(self.read()).write.parquet(hidden)
            publish(self.spark, hidden, f"{self.root}/v-{number:09d}-{run_id or uuid.uuid4().hex}")
        return self.read()
