"""Converted MRR per series and report period.

A series is a set of key columns (none for the grand total, a product and
price, a customer, ...). Its amount at a period end is the sum over
currencies of each currency balance converted to the target currency.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.functions.calendar import Calendar
from revmetrics.functions.time import local_day
from revmetrics.operators.balances import (
    bucket_changes,
    dense_balances,
    index_range,
    running_balance,
)
from revmetrics.operators.currency import (
    convert_long,
    period_rate_rows,
    period_rates,
    sum_converted,
)

# Rows, one per series and period, that a task adds up in memory.
TASK_ROWS = 1_000_000


def ledger_until(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Rows dated on or before the last period end; the filter reaches the scan."""
    cutoff = F.lit(calendar.last_end + dt.timedelta(days=1)).cast("timestamp_ntz")
    return ledger.where(F.col("local_event_timestamp") < cutoff)


def period_changes(ledger: DataFrame, calendar: Calendar, keys: Sequence[str],
                   clip_to_calendar: bool = True, period: Column | None = None) -> DataFrame:
    """Net change per key, currency and period: ``(keys..., currency, p, change)``.

    With ``clip_to_calendar`` rows after the last period are skipped at the
    scan; otherwise they land in period ``n`` so their series still exist.
    ``period`` overrides the period index of a row (the default is the period
    of its local event day).
    """
    if clip_to_calendar and calendar.n > 0:
        ledger = ledger_until(ledger, calendar)
    rows = ledger
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if period is None:
        period = calendar.index_of(local_day(F.col("local_event_timestamp")))
    return bucket_changes(rows, period, [*keys, "currency"])


def by_series(changes: DataFrame, listed: DataFrame, keys: Sequence[str], periods: int) -> DataFrame:
    """Deal changes out by series, in parts small enough for a row per series and period.

    ``listed`` holds the keys of every series. A few changes make up a series
    of hundreds of periods, so the size of the changes says little about that
    of the result; parts that Spark merges by size would be far too large.
    """
    series = listed.agg(F.approx_count_distinct(F.struct(*keys))).first()[0]
    parts = -(-series * periods // TASK_ROWS)
    if parts <= 1:
        return changes.repartition(*keys)
    # Spark takes a repartition to its default count for the shuffle of a join before it, and merges the parts again.
    default = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return changes.repartition(max(parts, default + 1), *keys)


def native_balances(ledger: DataFrame, calendar: Calendar, keys: Sequence[str] = (),
                    clip_to_calendar: bool = True) -> DataFrame:
    """Dense native balances ``(keys..., currency, p, balance)`` from each first change."""
    keys = list(keys)
    changes = period_changes(ledger, calendar, keys, clip_to_calendar)
    if keys:
        changes = changes.repartition(*keys)
    return dense_balances(changes, [*keys, "currency"], calendar.n)


def series_amounts(ledger: DataFrame, fx: DataFrame, calendar: Calendar,
                   keys: Sequence[str] = (), *, target: str = "usd", rounded: bool = True,
                   labels: DataFrame | None = None, label_cols: Sequence[str] = (),
                   include_unstarted: bool = False, offset_days: int = 1) -> DataFrame:
    """Converted amount per series and period.

    Returns ``(keys..., label_cols..., p, period_end, fx_present, amount)``
    with ``amount`` in target minor units (``bigint`` when rounded, else
    ``double``). A series has rows from its first change on; with
    ``include_unstarted`` it also has NULL rows for the periods before.

    ``labels`` (keyed by ``keys``) filters series with a semi-join before any
    window runs; its ``label_cols`` are joined to the result at the end, so
    long names never travel through the windows and aggregations.

    Shuffles: one partial aggregation of the ledger, then one repartition of
    the aggregated changes by ``keys``, into parts that follow from the number
    of series and periods. The label joins (labels as the build
    side), the windows and the per-series totals all reuse that partitioning;
    the per-period rate tables are bounded by the calendar and broadcast.
    """
    keys = list(keys)
    label_cols = list(label_cols)
    spark = ledger.sparkSession
    n = calendar.n
    changes = period_changes(ledger, calendar, keys, clip_to_calendar=not include_unstarted)
    if labels is not None:
        # Unlabelled series are dropped before any window runs. Labels are
        # the build side, whatever the size of either side.
        changes = changes.join(labels.select(*keys).hint("shuffle_hash"), keys, "left_semi")
    if keys:
        changes = by_series(changes, ledger if labels is None else labels, keys, n)
    running = running_balance(changes, [*keys, "currency"], n)
    if include_unstarted:
        # The earliest change row of each series (by period, then currency)
        # opens it; the NULL rows before each start branch off the windowed
        # rows. ``change`` is part of the comparison so that both branches
        # read the same aggregated columns and share the ledger's exchange.
        row = F.struct("p", "currency", "change")
        running = running.withColumn(
            "_opens", F.min(row).over(Window.partitionBy(*keys)) == row)
    dense = running.where(F.col("p") < n).select(
        *keys, "currency",
        F.explode(index_range(F.col("p"), F.least(F.col("until"), F.lit(n)) - 1)).alias("p"),
        "balance")
    rates = period_rates(spark, fx, calendar, offset_days)
    converted = convert_long(dense, period_rate_rows(rates, target), rounded)
    values = sum_converted(converted, [*keys, "p"], rounded)
    if include_unstarted:
        empty = running.where("_opens").select(
            *keys, F.explode(index_range(F.lit(0), F.least(F.col("p"), F.lit(n)) - 1)).alias("p"),
            F.lit(None).cast("long" if rounded else "double").alias("amount"))
        values = values.unionByName(empty)
    period_info = rates.select("p", "period_end", "fx_present")
    out = values.join(F.broadcast(period_info), "p")
    if labels is not None:
        # Names join once, on the series keys the result is partitioned by.
        out = out.join(labels.select(*keys, *label_cols).hint("shuffle_hash"), keys, "inner")
    return out.select(
        *keys, *label_cols, "p", "period_end", "fx_present",
        F.when(F.col("fx_present"), F.col("amount")).alias("amount"))


def total_amounts(ledger: DataFrame, fx: DataFrame, calendar: Calendar, *,
                  target: str = "usd", rounded: bool = True,
                  offset_days: int = 1, period: Column | None = None) -> DataFrame:
    """Converted grand total per period: ``(p, period_end, fx_present, amount)``.

    Every period of the calendar has a row; the amount is NULL when the FX
    row is missing, when no currency has a balance yet, or when a currency
    with a balance (or the target) lacks a usable rate.
    """
    spark = ledger.sparkSession
    changes = period_changes(ledger, calendar, [], clip_to_calendar=True, period=period)
    dense = dense_balances(changes, ["currency"], calendar.n)
    rates = period_rates(spark, fx, calendar, offset_days)
    values = sum_converted(convert_long(dense, period_rate_rows(rates, target), rounded),
                           ["p"], rounded)
    period_info = rates.select("p", "period_end", "fx_present")
    # Both sides hold at most one row per period.
    return period_info.join(F.broadcast(values), "p", "left").select(
        "p", "period_end", "fx_present",
        F.when(F.col("fx_present"), F.col("amount")).alias("amount"))
