"""MRR per product, price or customer.

Series reports use the same balances and conversion as the totals, per series
key. A series exists once it has a ledger row; by-price and by-product
reports also list each labelled series before it starts, with a NULL amount.
Catalog matching is exact: a price series is kept only when ``prices`` has
its price id with the same product id and ``products`` has the product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.functions.calendar import Calendar, as_date
from revmetrics.functions.money import minor_to_decimal
from revmetrics.functions.time import local_day
from revmetrics.operators.balances import (
    bucket_changes,
    cumulative_counts,
    dense_balances,
    running_balance,
)
from revmetrics.operators.catalog import price_intervals, price_labels, product_labels
from revmetrics.operators.currency import (
    convert_long,
    period_rate_rows,
    period_rates,
    sum_converted,
)
from revmetrics.operators.series import ledger_until, series_amounts, total_amounts
from revmetrics.plans.mrr import GRAIN_LABELS, report_calendar

PRICE_KEYS = ["product_id", "price_id"]
PRICE_LABELS = ["product_name", "price_nickname"]
INTERVAL_KEYS = ["recurring_interval", "recurring_interval_count"]


def mrr_by_price(ledger: DataFrame, fx: DataFrame, products: DataFrame, prices: DataFrame,
                 as_of, months: int = 24, grain: str = "month",
                 currency: str = "usd") -> DataFrame:
    """Labelled MRR per product and price at each period end.

    Periods without an FX row dated the next day give no rows. The amount is
    NULL before the series' first ledger row and 0.00 once it has churned.
    """
    calendar = report_calendar(grain, as_of, months)
    labels = price_labels(products, prices)
    values = series_amounts(ledger, fx, calendar, PRICE_KEYS, target=currency,
                            labels=labels, label_cols=PRICE_LABELS, include_unstarted=True)
    label = GRAIN_LABELS[grain]
    return values.where("fx_present").select(
        "product_name", "price_nickname", F.col("period_end").alias(label),
        "product_id", "price_id",
        minor_to_decimal(F.col("amount")).alias(f"total_mrr_in_{currency}"))


def mrr_by_product(ledger: DataFrame, fx: DataFrame, products: DataFrame, as_of,
                   months: int = 24, grain: str = "month",
                   currency: str = "usd") -> DataFrame:
    """Labelled MRR per product (any price, NULL prices included) at each period end."""
    calendar = report_calendar(grain, as_of, months)
    values = series_amounts(ledger, fx, calendar, ["product_id"], target=currency,
                            labels=product_labels(products), label_cols=["product_name"],
                            include_unstarted=True)
    return values.where("fx_present").select(
        "product_name", F.col("period_end").alias(GRAIN_LABELS[grain]), "product_id",
        minor_to_decimal(F.col("amount")).alias(f"total_mrr_in_{currency}"))


def top_price_series(by_price: DataFrame, last_period: DataFrame, n: int = 5,
                     period_col: str = "month_end",
                     amount_col: str = "total_mrr_in_usd") -> DataFrame:
    """Every row of the ``n`` largest price series, ranked at the latest period.

    ``last_period`` is a one-row DataFrame holding the newest period that has
    rows. Series are ranked by their amount there, NULLs last, ties by product
    id then price id (byte order). Adds ``series_rank`` (1 = largest).
    The top ``n`` is taken with a distributed top-k, so only ``n`` rows ever
    meet in one place; they are broadcast back to pick the whole histories.
    """
    latest = by_price.join(F.broadcast(last_period), period_col, "left_semi")
    top = (latest.orderBy(F.desc_nulls_last(amount_col), F.asc("product_id"), F.asc("price_id"))
           .limit(n).select(*PRICE_KEYS, amount_col))
    ranked = top.select(*PRICE_KEYS, F.row_number().over(
        Window.orderBy(F.desc_nulls_last(amount_col), F.asc("product_id"), F.asc("price_id")))
        .alias("series_rank"))
    return by_price.join(F.broadcast(ranked), PRICE_KEYS, "inner").select(
        *by_price.columns, "series_rank")


def mrr_top_prices(ledger, fx, products, prices, as_of, months=24, n=5,
                   currency="usd") -> DataFrame:
    """The month-end by-price report cut to its ``n`` largest series, whole histories kept."""
    by_price = mrr_by_price(ledger, fx, products, prices, as_of, months, "month", currency)
    calendar = report_calendar("month", as_of, months)
    rates = period_rates(ledger.sparkSession, fx, calendar)
    last = rates.where("fx_present").agg(F.max("period_end").alias("month_end"))
    return top_price_series(by_price, last, n, "month_end", f"total_mrr_in_{currency}")


def top_price_movers(by_price: DataFrame, last_two: DataFrame, n: int = 10,
                     period_col: str = "month_end",
                     amount_col: str = "total_mrr_in_usd") -> DataFrame:
    """The ``n`` price series whose amount changed most between two periods.

    ``last_two`` holds the newest period (``role`` = ``current``) and the one
    before it (``role`` = ``previous``). A series without an amount in a period
    (not started yet) counts as 0 there; series that did not change are left
    out. Ranked by the absolute change, ties by product id then price id.

    The two periods are picked with a broadcast equi-join, the pair of
    amounts per series is a grouping on the series keys the by-price report
    is already partitioned by, and the top ``n`` is a distributed top-k.
    """
    amount = F.col(amount_col)
    pair = by_price.join(F.broadcast(last_two), period_col, "inner")
    current = F.max(F.when(F.col("role") == "current", amount))
    previous = F.max(F.when(F.col("role") == "previous", amount))
    moves = pair.groupBy(*PRICE_KEYS, *PRICE_LABELS).agg(
        F.max(F.when(F.col("role") == "current", F.col(period_col))).alias(period_col),
        F.max(F.when(F.col("role") == "previous", F.col(period_col))).alias(
            f"previous_{period_col}"),
        previous.alias(f"previous_{amount_col}"), current.alias(amount_col))
    change_col = amount_col.replace("total_mrr_in_", "change_in_")
    change = (F.coalesce(F.col(amount_col), F.lit(0))
              - F.coalesce(F.col(f"previous_{amount_col}"), F.lit(0)))
    order = [F.desc(F.abs(F.col(change_col))), F.asc("product_id"), F.asc("price_id")]
    scored = moves.where(F.col(period_col).isNotNull()).withColumn(change_col, change) \
        .where(F.col(change_col) != 0)
    top = scored.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("mover_rank"),
        *PRICE_LABELS, *PRICE_KEYS, f"previous_{period_col}", period_col,
        f"previous_{amount_col}", amount_col, change_col)


def mrr_top_price_movers(ledger, fx, products, prices, as_of, months=24, n=10,
                         currency="usd") -> DataFrame:
    """Price series with the largest MRR change between the two newest month ends.

    Explains a move of the month-end total: which labelled prices grew or
    shrank most from the month end before the newest one that has FX rates.
    """
    by_price = mrr_by_price(ledger, fx, products, prices, as_of, months, "month", currency)
    calendar = report_calendar("month", as_of, months)
    rates = period_rates(ledger.sparkSession, fx, calendar)
    # At most two of the calendar's periods, numbered from the newest.
    ends = rates.where("fx_present").select(
        F.col("period_end").alias("month_end"),
        F.row_number().over(Window.orderBy(F.desc("period_end"))).alias("k"))
    last_two = ends.where(F.col("k") <= 2).select(
        "month_end", F.when(F.col("k") == 1, "current").otherwise("previous").alias("role"))
    return top_price_movers(by_price, last_two, n, "month_end", f"total_mrr_in_{currency}")


def mrr_by_interval(ledger: DataFrame, fx: DataFrame, prices: DataFrame, as_of,
                    months: int = 24, currency: str = "usd") -> DataFrame:
    """Month-end MRR per billing interval of the price (``month`` x 1, ``year`` x 1, ...).

    Changes are first netted per price, currency and month (one partial
    aggregation of the ledger), and the catalog's interval is joined to those
    cells, never to raw ledger rows, so the one hot price is a handful of
    cells by then. Rows whose price is NULL or missing from ``prices`` make up
    the ``unknown`` interval with a NULL count, so the intervals cover the
    whole ledger; each interval is converted and rounded per currency like
    the total report.
    """
    spark = ledger.sparkSession
    calendar = report_calendar("month", as_of, months)
    rows = ledger_until(ledger, calendar)
    period = calendar.index_of(local_day(F.col("local_event_timestamp")))
    cells = bucket_changes(rows, period, ["price_id", "currency"])
    labelled = cells.join(price_intervals(prices), "price_id", "left").select(
        F.coalesce(F.col("recurring_interval"), F.lit("unknown")).alias("recurring_interval"),
        "recurring_interval_count", "currency", "p", "change")
    changes = bucket_changes(labelled, F.col("p"), [*INTERVAL_KEYS, "currency"], "change")
    dense = dense_balances(changes, [*INTERVAL_KEYS, "currency"], calendar.n)
    rates = period_rates(spark, fx, calendar)
    values = sum_converted(convert_long(dense, period_rate_rows(rates, currency)),
                           [*INTERVAL_KEYS, "p"])
    info = rates.select("p", "period_end", "fx_present")
    # The period table holds one row per month end.
    return values.join(F.broadcast(info), "p").where("fx_present").select(
        F.col("period_end").alias("month_end"), *INTERVAL_KEYS,
        minor_to_decimal(F.col("amount")).alias(f"total_mrr_in_{currency}"))


def mrr_by_price_gap(ledger, fx, products, prices, as_of, months=24,
                     currency="usd") -> DataFrame:
    """Per month end, the part of the total that the labelled by-price report leaves out."""
    calendar = report_calendar("month", as_of, months)
    totals = total_amounts(ledger, fx, calendar, target=currency).where("fx_present")
    by_price = mrr_by_price(ledger, fx, products, prices, as_of, months, "month", currency)
    amount = f"total_mrr_in_{currency}"
    labelled = by_price.groupBy("month_end").agg(F.sum(amount).alias("labelled"))
    total = minor_to_decimal(F.col("amount"))
    labelled_amount = F.coalesce(F.col("labelled"), F.lit(0)).cast("decimal(21,2)")
    # One row per month end on each side.
    return (totals.select(F.col("period_end").alias("month_end"), "amount")
            .join(F.broadcast(labelled), "month_end", "left")
            .select("month_end", total.alias(amount),
                    labelled_amount.alias(f"labelled_mrr_in_{currency}"),
                    (total - labelled_amount).cast("decimal(22,2)").alias(f"gap_in_{currency}")))


def price_mrr_quantiles(ledger, fx, products, prices, as_of, months=24, currency="usd",
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive per-price MRR per month end.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    no month's amounts are gathered in one place; its rank error is about
    ``n / accuracy``.
    """
    amount = f"total_mrr_in_{currency}"
    by_price = mrr_by_price(ledger, fx, products, prices, as_of, months, "month", currency)
    q = F.percentile_approx(F.col(amount).cast("double"), [0.5, 0.9, 0.99], accuracy)
    return by_price.where(F.col(amount) > 0).groupBy("month_end").agg(
        F.count("*").alias("n_prices"), q.alias("q")).select(
        "month_end", "n_prices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def customer_mrr(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24,
                 grain: str = "month", currency: str = "usd") -> DataFrame:
    """MRR per customer at each period end with an FX row, from the customer's first row on."""
    calendar = report_calendar(grain, as_of, months)
    values = series_amounts(ledger, fx, calendar, ["customer_id"], target=currency)
    return values.where("fx_present").select(
        F.col("period_end").alias(GRAIN_LABELS[grain]), "customer_id",
        minor_to_decimal(F.col("amount")).alias(f"mrr_in_{currency}"))


def top_customers(ledger: DataFrame, fx: DataFrame, as_of, n: int = 100,
                  currency: str = "usd") -> DataFrame:
    """The ``n`` customers with the highest MRR on the last day before ``as_of``.

    Customers whose balances cannot all be converted are left out. Ranking is
    a distributed top-k (``TakeOrderedAndProject``); only ``n`` rows are
    numbered afterwards.
    """
    day = as_date(as_of) - dt.timedelta(days=1)
    calendar = Calendar.days(day, day)
    values = series_amounts(ledger, fx, calendar, ["customer_id"], target=currency)
    amount = f"mrr_in_{currency}"
    scored = values.where(F.col("fx_present") & F.col("amount").isNotNull()).select(
        "customer_id", minor_to_decimal(F.col("amount")).alias(amount))
    top = scored.orderBy(F.desc(amount), F.asc("customer_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(amount), F.asc("customer_id")))
        .cast("int").alias("rank"), "customer_id", amount)


def active_items(ledger: DataFrame, as_of, months: int = 24) -> DataFrame:
    """Number of subscription items with a positive balance per month end and currency.

    No item-by-month grid is built: each item's running balance is computed
    at its own change periods only, every stretch with a positive balance adds
    +1 where it starts and -1 where it stops, and a running sum of those
    deltas per currency gives the count at each month end.
    """
    calendar = report_calendar("month", as_of, months)
    n = calendar.n
    rows = ledger_until(ledger, calendar)
    period = calendar.index_of(local_day(F.col("local_event_timestamp")))
    changes = bucket_changes(rows, period, ["subscription_item_id", "currency"])
    running = running_balance(changes, ["subscription_item_id", "currency"], n)
    paying = running.where((F.col("balance") > 0) & (F.col("p") < n))
    deltas = paying.select("currency", "p", F.lit(1).alias("delta")).unionByName(
        paying.where(F.col("until") < n).select(
            "currency", F.col("until").alias("p"), F.lit(-1).alias("delta")))
    levels = cumulative_counts(deltas, ["currency"], n)
    cal = calendar.frame(ledger.sparkSession, "month_end")
    return levels.where(F.col("level") > 0).join(F.broadcast(cal), "p").select(
        "month_end", "currency", F.col("level").cast("long").alias("active_items"))


def active_customers_approx(ledger: DataFrame, as_of, months: int = 24,
                            rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers with any ledger row per month of the window.

    HyperLogLog++ sketches merge across partitions, so a month's customers are
    never gathered in one task. ``rsd`` is the relative standard deviation.
    """
    calendar = report_calendar("day", as_of, months)
    start = calendar.first_end
    stop = calendar.last_end
    rows = ledger.where(
        (F.col("local_event_timestamp") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("local_event_timestamp") < F.lit(stop + dt.timedelta(days=1)).cast("timestamp_ntz")))
    return rows.groupBy(F.trunc(local_day(F.col("local_event_timestamp")), "month")
                        .alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))
