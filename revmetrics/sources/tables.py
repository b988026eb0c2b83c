"""Readers for the billing tables with declared schemas.

Each reader checks the stored schema against the declared one before reading,
so a missing or mistyped column fails the job at once instead of surfacing as
NULLs deep inside a report. The check reads only file footers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revmetrics.sources import schemas as S


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatchError`` unless ``stored`` has every declared column and type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif by_name[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {by_name[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               validate: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema, optionally checking it first."""
    if validate:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_ledger(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """The change ledger: one row per signed MRR change of a subscription item."""
    return read_table(spark, path, S.LEDGER_SCHEMA, validate)


def read_fx(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Daily exchange rates: ``date`` and the JSON text of units per one USD."""
    return read_table(spark, path, S.FX_SCHEMA, validate)


def read_products(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    return read_table(spark, path, S.PRODUCTS_SCHEMA, validate)


def read_prices(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    return read_table(spark, path, S.PRICES_SCHEMA, validate)


@dataclass
class BillingTables:
    """The four billing tables of one folder, read lazily with declared schemas."""

    spark: SparkSession
    folder: str
    validate: bool = True
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, table_path(self.folder, name), S.SCHEMAS[name], self.validate)
        return self._cache[name]

    @property
    def ledger(self) -> DataFrame:
        return self._get(S.LEDGER)

    @property
    def fx(self) -> DataFrame:
        return self._get(S.FX)

    @property
    def products(self) -> DataFrame:
        return self._get(S.PRODUCTS)

    @property
    def prices(self) -> DataFrame:
        return self._get(S.PRICES)

    def register_views(self) -> None:
        """Expose the tables to Spark SQL under their own names."""
        for name in S.SCHEMAS:
            self._get(name).createOrReplaceTempView(name)
