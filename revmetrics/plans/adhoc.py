"""Ad hoc Spark SQL over the billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revmetrics.sources.tables import BillingTables


def run_sql(tables: BillingTables, sql: str, args: dict | None = None) -> DataFrame:
    """Run a user's SQL text over the billing tables, registered under their own names.

    ``args`` binds named parameters (``:name`` markers) safely instead of
    pasting values into the text.
    """
    tables.register_views()
    return tables.spark.sql(sql, args=args or None)
