"""Tables that are published together: readers see all of them, or the ones before.

A set of tables is written into a new folder of its own and counts only once a
marker file is in place there, the last and single step. Until then, and if the
set is withdrawn instead, readers get the set published before. Earlier sets stay
as they are, so that a query that reads one of them can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from revmetrics.sources.files import delete_folder, is_committed, list_names, mark_committed


class TableSet:
    """One set of tables, stored under ``folder`` but not yet published."""

    def __init__(self, spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> None:
        self.spark, folder = spark, folder.rstrip("/")
        newest = max((int(name.split("-")[0]) for name in _sets(spark, folder)), default=0)
        self.path = f"{folder}/{newest + 1:010d}-{uuid.uuid4().hex[:12]}"
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def publish(self) -> None:
        """Put this set in the place of the one before."""
        mark_committed(self.spark, self.path)

    def withdraw(self) -> None:
        """Remove the tables of this set, which was not published."""
        delete_folder(self.spark, self.path)


def _sets(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.split("-")[0].isdigit()]


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A table of the newest published set under ``folder``; None before the first."""
    folder = folder.rstrip("/")
    for found in sorted(_sets(spark, folder), reverse=True):
        if is_committed(spark, f"{folder}/{found}"):
            return spark.read.parquet(f"{folder}/{found}/{name}")
    return None
