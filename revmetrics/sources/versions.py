"""Small tables that are replaced as a whole, one complete version at a time.

A version is a folder that counts only once Spark's ``_SUCCESS`` marker is in
it, so a run that stops midway leaves the version before it in force. Writing a
committed version again does nothing, which makes a replayed batch harmless.
Meant for tables bounded by the calendar, such as balances or rates by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revmetrics.sources.files import delete_folder, is_committed, list_names

KEPT_VERSIONS = 2


class VersionedTable:
    """The versions of one table folder; removes older ones that this object wrote."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._made: list[str] = []

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:010d}"

    def latest(self, before: int | None = None) -> int | None:
        """The newest committed version, older than ``before`` if given."""
        numbers = [int(n[1:]) for n in list_names(self.spark, self.folder) if n[:1] == "v" and n[1:].isdigit()]
        return next((n for n in sorted(numbers, reverse=True)
                     if (before is None or n < before) and is_committed(self.spark, self._path(n))), None)

    def read(self, schema, version: int | None = None) -> DataFrame:
        """A version's rows (default: the newest); no rows before the first commit."""
        version = self.latest() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a complete version, then drop all but the last few made here."""
        df.write.mode("overwrite").parquet(self._path(version))
        self._made.append(self._path(version))
        while len(self._made) > KEPT_VERSIONS:
            delete_folder(self.spark, self._made.pop(0))

    def upsert(self, updates: DataFrame, keys: Sequence[str], version: int | None = None) -> None:
        """Replace or insert rows by ``keys``; ``updates`` holds one row per key at most."""
        if version is None:
            version = (self.latest() or 0) + 1
        elif is_committed(self.spark, self._path(version)):
            return
        base = self.latest(before=version)
        if base is None:
            self.write(updates, version)
            return
        updates = updates.persist()  # both the keys and the rows are needed
        try:
            kept = self.read(updates.schema, base).join(updates.select(*keys), list(keys), "left_anti")
            self.write(kept.select(*updates.columns).unionByName(updates), version)
        finally:
            updates.unpersist()
