"""Declared schemas, table readers and writers, report files and ingestion."""

from revmetrics.sources.schemas import (
    FX_SCHEMA,
    LEDGER_SCHEMA,
    PRICES_SCHEMA,
    PRODUCTS_SCHEMA,
)
from revmetrics.sources.tables import (
    BillingTables,
    SchemaMismatchError,
    read_fx,
    read_ledger,
    read_prices,
    read_products,
    read_table,
)

__all__ = [
    "BillingTables",
    "FX_SCHEMA",
    "LEDGER_SCHEMA",
    "PRICES_SCHEMA",
    "PRODUCTS_SCHEMA",
    "SchemaMismatchError",
    "read_fx",
    "read_ledger",
    "read_prices",
    "read_products",
    "read_table",
]
