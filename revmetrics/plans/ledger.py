"""Ledger jobs: daily changes, series inventory, data checks and item audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.functions.calendar import as_date
from revmetrics.functions.time import day_in_zone, local_day
from revmetrics.operators.balances import bucket_changes, dense_balances
from revmetrics.operators.running import split_running_sum
from revmetrics.plans.mrr import report_calendar
from revmetrics.operators.series import ledger_until
from revmetrics.session import fresh_dir


def daily_changes(ledger: DataFrame, keys=("currency",), with_counts: bool = True) -> DataFrame:
    """Net MRR change per merchant-local day and key; NULL keys form their own groups."""
    aggs = [F.sum("mrr_change").alias("mrr_change_on_day")]
    if with_counts:
        aggs.append(F.count("*").alias("n_rows"))
    return ledger.groupBy(local_day(F.col("local_event_timestamp")).alias("date"), *keys).agg(*aggs)


def daily_changes_in_zone(ledger: DataFrame, zone: str) -> DataFrame:
    """Net MRR change per day of ``zone``'s wall clock (from the UTC event time) and currency."""
    return ledger.groupBy(day_in_zone(F.col("event_timestamp"), zone).alias("date"),
                          "currency").agg(F.sum("mrr_change").alias("mrr_change_on_day"))


def running_balance_by_day(ledger: DataFrame) -> DataFrame:
    """Sparse running balance per currency on each day with a change.

    The window runs over daily aggregates (one row per day and currency), so
    its size is bounded by the calendar, never by the row count.
    """
    days = daily_changes(ledger, with_counts=False)
    w = Window.partitionBy("currency").orderBy("date")
    return days.select("date", "currency", "mrr_change_on_day",
                       F.sum("mrr_change_on_day").over(
                           w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                       .alias("mrr"))


def ledger_segments(ledger: DataFrame) -> DataFrame:
    """Every observed product, price and currency combination with its span and net change."""
    day = local_day(F.col("local_event_timestamp"))
    return ledger.groupBy("product_id", "price_id", "currency").agg(
        F.min(day).alias("first_date"), F.max(day).alias("last_date"),
        F.count("*").alias("n_rows"), F.sum("mrr_change").alias("net_mrr_change"))


def price_series_native(ledger: DataFrame, as_of, months: int = 24) -> DataFrame:
    """Month-end native balance per product, price and currency, no catalog check.

    Rows exist from a series' first row on; 0 once fully churned.
    """
    calendar = report_calendar("month", as_of, months)
    keys = ["product_id", "price_id", "currency"]
    rows = ledger_until(ledger, calendar).where(
        F.col("product_id").isNotNull() & F.col("price_id").isNotNull())
    changes = bucket_changes(rows, calendar.index_of(local_day(F.col("local_event_timestamp"))),
                             keys)
    dense = dense_balances(changes, keys, calendar.n)
    cal = calendar.frame(ledger.sparkSession, "month_end")
    return dense.join(F.broadcast(cal), "p").select(
        "month_end", "product_id", "price_id", "currency",
        F.col("balance").cast("long").alias("mrr"))


def mrr_movements(ledger: DataFrame, as_of, months: int = 24) -> DataFrame:
    """New, expansion, contraction, churned and other MRR per month and currency.

    Months of the trailing window by the month of the local event time;
    amounts in native minor units, 0 when a category has no rows.
    """
    calendar = report_calendar("day", as_of, months)
    start = dt.datetime.combine(calendar.first_end, dt.time())
    stop = dt.datetime.combine(calendar.last_end + dt.timedelta(days=1), dt.time())
    ts = F.col("local_event_timestamp")
    rows = ledger.where((ts >= F.lit(start).cast("timestamp_ntz"))
                        & (ts < F.lit(stop).cast("timestamp_ntz")))
    kind, change = F.col("event_type"), F.col("mrr_change")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, change)), F.lit(0)).cast("long")

    known = kind.isin("started", "changed", "ended")
    return rows.groupBy(F.trunc(local_day(ts), "month").alias("month_start"), "currency").agg(
        total(kind == "started").alias("new_mrr"),
        total((kind == "changed") & (change > 0)).alias("expansion_mrr"),
        total((kind == "changed") & (change < 0)).alias("contraction_mrr"),
        total(kind == "ended").alias("churned_mrr"),
        total(~known | kind.isNull()).alias("other_mrr"),
        F.sum(change).cast("long").alias("net_mrr"))


def repeated_ids(ledger: DataFrame) -> DataFrame:
    """Event ids delivered more than once: ``(id, copies, identical)``.

    Two aggregations, per distinct whole row and then per id, share one
    shuffle by id.
    ``identical`` is true when all copies are equal in every column.
    """
    cols = ledger.columns
    variants = ledger.repartition("id").groupBy(*cols).agg(F.count("*").alias("n"))
    return variants.groupBy("id").agg(
        F.sum("n").alias("copies"), (F.count("*") == 1).alias("identical")).where(
        F.col("copies") >= 2)


def catalog_status(ledger: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Catalog match of each distinct ``(product_id, price_id)`` pair of the ledger.

    Returns ``(product_id, price_id, n_rows, reason)``; ``reason`` is NULL for
    a pair the by-price reports can label, else the first failing check:
    ``null_key``, ``unknown_price``, ``product_mismatch``, ``unknown_product``.
    The ledger is pre-aggregated to pairs before meeting the catalog, so a
    hot price is one row in the join.
    """
    pairs = ledger.groupBy("product_id", "price_id").agg(F.count("*").alias("n_rows"))
    price_owner = prices.select(F.col("id").alias("price_id"),
                                F.col("product_id").alias("catalog_product_id"))
    known_products = products.select(F.col("id").alias("product_id"),
                                     F.lit(True).alias("product_known"))
    joined = (pairs.join(price_owner, "price_id", "left")
              .join(known_products, "product_id", "left"))
    reason = (F.when(F.col("product_id").isNull() | F.col("price_id").isNull(), "null_key")
              .when(F.col("catalog_product_id").isNull(), "unknown_price")
              .when(F.col("catalog_product_id") != F.col("product_id"), "product_mismatch")
              .when(F.col("product_known").isNull(), "unknown_product"))
    return joined.select("product_id", "price_id", "n_rows", "catalog_product_id",
                         F.col("product_known").isNotNull().alias("product_known"),
                         reason.alias("reason"))


def unlabelled_rows(ledger: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Ledger rows the by-price reports cannot label, each with its reason.

    The failing id pairs are stored first, so that the join with the ledger is planned
    by their real size: a small set is broadcast, and raw rows stay where they are.
    Beyond that, adaptive execution splits the partitions of a very common pair.
    """
    spark, path = ledger.sparkSession, fresh_dir(ledger.sparkSession, "failing-pairs")
    catalog_status(ledger, products, prices).where("reason is not null").select(
        F.col("product_id").alias("product"), F.col("price_id").alias("price"), "reason").write.parquet(path)
    same = F.col("product_id").eqNullSafe(F.col("product")) & F.col("price_id").eqNullSafe(F.col("price"))
    return ledger.join(spark.read.parquet(path), same).select(
        "id", "product_id", "price_id", "currency", "local_event_timestamp", "mrr_change", "reason")


QUALITY_CHECKS = ("rows", "repeated_rows", "null_price_id", "null_product_id", "unknown_price",
                  "product_mismatch", "unknown_product", "zero_change", "late", "after_as_of")


def ledger_quality(ledger: DataFrame, products: DataFrame, prices: DataFrame,
                   as_of) -> DataFrame:
    """Row counts of each data check, ``(check, n)``, all checks always present.

    One scan computes the row-level counts; catalog checks run on distinct id
    pairs only. ``late`` means landed more than 24 hours after the event.
    """
    as_of = as_date(as_of)
    late = F.col("loaded_at") > F.col("event_timestamp") + F.expr("INTERVAL 24 HOURS")
    after = F.col("local_event_timestamp") >= F.lit(
        dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    counts = ledger.agg(
        F.count("*").alias("rows"),
        (F.count("*") - F.count_distinct("id")).alias("repeated_rows"),
        F.count_if(F.col("price_id").isNull()).alias("null_price_id"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(F.col("mrr_change") == 0).alias("zero_change"),
        F.count_if(late).alias("late"),
        F.count_if(after).alias("after_as_of"))
    status = catalog_status(ledger, products, prices)
    catalog = status.agg(
        F.sum(F.when(F.col("price_id").isNotNull() & F.col("catalog_product_id").isNull(),
                     F.col("n_rows"))).alias("unknown_price"),
        F.sum(F.when(F.col("catalog_product_id").isNotNull() & F.col("product_id").isNotNull()
                     & (F.col("catalog_product_id") != F.col("product_id")),
                     F.col("n_rows"))).alias("product_mismatch"),
        F.sum(F.when(F.col("product_id").isNotNull() & ~F.col("product_known"),
                     F.col("n_rows"))).alias("unknown_product"))
    # Two one-row aggregates, each padded with the other's columns as NULL,
    # folded into one row.
    cols = counts.columns + catalog.columns
    padded = [df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("long").alias(c)
                          for c in cols]) for df in (counts, catalog)]
    wide = padded[0].unionByName(padded[1]).agg(*[F.max(c).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', CAST(coalesce({c}, 0) AS BIGINT)" for c in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (check, n)")


def item_balances(ledger: DataFrame, as_of) -> DataFrame:
    """Current balance of every subscription item still paying or owing.

    One row per ``(subscription_item_id, currency)`` whose changes before
    ``as_of`` do not sum to 0, with the customer of its latest row (ties by
    greatest id) and the time of its latest change. One partial aggregation.
    """
    cutoff = F.lit(dt.datetime.combine(as_date(as_of), dt.time())).cast("timestamp_ntz")
    rows = ledger.where(F.col("local_event_timestamp") < cutoff)
    order = F.struct("local_event_timestamp", "id")
    return rows.groupBy("subscription_item_id", "currency").agg(
        F.max_by("customer_id", order).alias("customer_id"),
        F.sum("mrr_change").alias("mrr"),
        F.max("local_event_timestamp").alias("last_change")).where(F.col("mrr") != 0).select(
        "subscription_item_id", "currency", "customer_id", "mrr", "last_change")


def item_history(ledger: DataFrame) -> DataFrame:
    """Each ledger row with its item's running MRR after it.

    Ordered by ``(local_event_timestamp, id)`` within an item and currency;
    copies of a row are peers and all show the sum including every copy. The
    running sum is split by day so that one very busy item is spread across
    many tasks (see ``split_running_sum``).
    """
    rows = ledger.select("id", "subscription_item_id", "currency", "local_event_timestamp",
                         "event_type", "mrr_change")
    history = split_running_sum(
        rows, keys=["subscription_item_id", "currency"],
        bucket=local_day(F.col("local_event_timestamp")),
        order=["local_event_timestamp", "id"], value="mrr_change", out="item_mrr")
    return history.select(*rows.columns, "item_mrr")
