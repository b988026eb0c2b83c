"""Typed exchange-rate table, upserted by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmetrics.plans.fx import fx_rate_maps
from revmetrics.sources.versions import VersionedTable


def load_fx_rates(fx: DataFrame, table_dir: str) -> None:
    """Upsert ``(date, rates)`` into the rates table.

    A re-delivered day replaces the stored one; other days are untouched.
    """
    VersionedTable(fx.sparkSession, table_dir).upsert(fx_rate_maps(fx).select("date", "rates"), ["date"])


def read_fx_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    return VersionedTable(spark, table_dir).read("date date, rates map<string,double>")
