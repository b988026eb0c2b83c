"""Running balances over report periods.

MRR is a stock: the balance at a date is the sum of every change up to it.
The operators here compute it without ever running a window over raw ledger
rows and without a cross join:

1. ``bucket_changes`` maps each row to a period index and sums per key and
   period. Spark aggregates partially before the shuffle, so a hot key costs
   one row per map task and period, never its raw rows.
2. ``dense_balances`` runs one window over those aggregated rows (at most
   ``n + 1`` per key) for the running sum and the next change's index, then
   fills the gap forward with ``explode(sequence(...))``.

Earlier history folds into period 0 (the opening balance), so a date filter
below the running sum is never needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def index_range(start: Column, stop: Column) -> Column:
    """Integer array ``start .. stop``; empty when ``start > stop``."""
    return F.when(start <= stop, F.sequence(start, stop)).otherwise(
        F.array().cast("array<int>"))


def bucket_changes(rows: DataFrame, period: Column, keys: Sequence[str],
                   value: str = "mrr_change") -> DataFrame:
    """Net change per key and period index: ``(keys..., p, change)``."""
    return rows.groupBy(*keys, period.cast("int").alias("p")).agg(
        F.sum(value).alias("change"))


def running_balance(changes: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Sparse running balance per key: ``(keys..., p, change, balance, until)``.

    ``until`` is the index of the key's next change, or ``n``. Indexes are
    unique per key after ``bucket_changes``, so a ROWS frame equals RANGE.
    """
    w = Window.partitionBy(*keys).orderBy("p")
    return changes.select(
        *keys, "p", "change",
        F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("balance"),
        F.coalesce(F.lead("p").over(w), F.lit(n)).alias("until"))


def dense_balances(changes: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Balance per key for every period from its first change to ``n - 1``.

    Returns ``(keys..., p, balance)``; periods before a key's first change
    have no row (their balance is NULL by definition).
    """
    running = running_balance(changes, keys, n)
    return running.where(F.col("p") < n).select(
        *keys,
        F.explode(index_range(F.col("p"), F.least(F.col("until"), F.lit(n)) - 1)).alias("p"),
        "balance")


def opened_balances(changes: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Balance per key for every period from 0 to ``n - 1``: ``(keys..., p, balance)``.

    The balance is NULL before the key's first change. That change's row also opens the
    periods before it, so the changes are read once.
    """
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("p")) == 1
    running = running_balance(changes, keys, n).withColumn("_from", F.when(first, 0).otherwise(F.col("p")))
    last = F.least(F.col("until"), F.lit(n)) - 1
    return running.select(*keys, F.col("p").alias("_since"), "balance", F.explode(index_range(F.col("_from"), last)).alias("p")).select(
        *keys, "p", F.when(F.col("p") >= F.col("_since"), F.col("balance")).alias("balance"))


def cumulative_counts(deltas: DataFrame, keys: Sequence[str], n: int,
                      value: str = "delta") -> DataFrame:
    """Turn ``(keys..., p, delta)`` events into a level for every period.

    The level at ``p`` is the sum of deltas at or before ``p``; the result has
    a row per key and period from the key's first delta to ``n - 1``.
    """
    changes = deltas.groupBy(*keys, "p").agg(F.sum(value).alias("change"))
    return dense_balances(changes, keys, n).withColumnRenamed("balance", "level")
