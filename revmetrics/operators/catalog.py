"""Catalog labels for price and product series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_labels(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Each price whose product exists, with both labels as stored.

    ``(product_id, price_id, product_name, price_nickname)``, unique per
    ``price_id``. Ids compare exactly; names keep NULLs, spaces and case.
    """
    p = prices.select(F.col("product_id"), F.col("id").alias("price_id"),
                      F.col("nickname").alias("price_nickname"))
    prod = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return p.join(prod, "product_id", "inner").select(
        "product_id", "price_id", "product_name", "price_nickname")


def product_labels(products: DataFrame) -> DataFrame:
    """``(product_id, product_name)``."""
    return products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))


def price_intervals(prices: DataFrame) -> DataFrame:
    """``(price_id, recurring_interval, recurring_interval_count)``, one row per price id.

    Should a price id repeat, its smallest interval is kept, so a repeated
    catalog row never counts a ledger change twice.
    """
    pick = F.min(F.struct("recurring_interval", "recurring_interval_count")).alias("i")
    return prices.groupBy(F.col("id").alias("price_id")).agg(pick).select(
        "price_id", F.col("i.recurring_interval").alias("recurring_interval"),
        F.col("i.recurring_interval_count").alias("recurring_interval_count"))
