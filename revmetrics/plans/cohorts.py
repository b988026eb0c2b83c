"""Net revenue retention of monthly customer cohorts.

A customer belongs to the cohort of the month holding its first ledger row.
A cohort's net revenue retention at a later month end is the cohort's MRR
there divided by its MRR at the end of its first month: expansions raise it,
contractions and churn lower it, and customers joining later never enter it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.functions.money import minor_to_decimal
from revmetrics.operators.series import series_amounts
from revmetrics.plans.mrr import report_calendar


def _sum_or_null(col: str) -> Column:
    """Sum that is NULL as soon as one member is NULL (an amount that could not be converted)."""
    return F.when(F.count_if(F.col(col).isNull()) == 0, F.sum(col))


def net_revenue_retention(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24,
                          currency: str = "usd") -> DataFrame:
    """Per cohort month and later month end: cohort size, starting MRR, MRR and their ratio.

    Only cohorts whose first month lies after the first month end of the
    window are reported; the first period also holds every earlier change, so
    it cannot tell new customers from old ones. Month ends without an FX row
    give no rows; a starting MRR of zero gives a NULL ratio.

    Per-customer amounts come from the series engine, partitioned by
    customer; the cohort of each customer and its starting amount are window
    functions over that same partitioning (at most one row per month end),
    and the cohort totals are a partial aggregation to at most
    ``periods * periods`` groups.
    """
    calendar = report_calendar("month", as_of, months)
    values = series_amounts(ledger, fx, calendar, ["customer_id"], target=currency)
    customer = Window.partitionBy("customer_id")
    since_first = customer.orderBy("p").rowsBetween(Window.unboundedPreceding,
                                                    Window.currentRow)
    rows = values.select(
        "p", "period_end", "fx_present", "amount",
        F.min("p").over(customer).alias("cohort_p"),
        F.first("amount").over(since_first).alias("start_amount"))
    cohorts = rows.where((F.col("cohort_p") >= 1) & F.col("fx_present")).groupBy(
        "cohort_p", "p", "period_end").agg(
        F.count("*").alias("customers"),
        _sum_or_null("start_amount").alias("start_amount"),
        _sum_or_null("amount").alias("amount"))
    ratio = F.when(F.col("start_amount") > 0, F.col("amount") / F.col("start_amount"))
    return cohorts.select(
        F.trunc(calendar.end_of(F.col("cohort_p")), "month").alias("cohort_month"),
        F.col("period_end").alias("month_end"),
        (F.col("p") - F.col("cohort_p")).cast("int").alias("months_since_start"),
        "customers",
        minor_to_decimal(F.col("start_amount")).alias(f"starting_mrr_in_{currency}"),
        minor_to_decimal(F.col("amount")).alias(f"mrr_in_{currency}"),
        ratio.alias("net_revenue_retention"))
