"""Closing a month: audit it, set aside what can't be labelled, publish the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.plans.by_series import mrr_by_price
from revmetrics.plans.ledger import unlabelled_rows
from revmetrics.plans.mrr import mrr_monthly, report_calendar
from revmetrics.sources.published import TableSet, read_published
from revmetrics.sources.tables import BillingTables

REPORTS = ["mrr_monthly", "mrr_by_price_monthly"]
QUARANTINE = "unlabelled_ledger_rows"


def close_month(tables: BillingTables, folder: str, as_of, months: int = 24) -> DataFrame:
    """Close the last month that ended before ``as_of`` and publish its reports under ``folder``.

    The ledger rows that the by-price report can't label are published in any case.
    The audit passes if the month's total has an amount, so exchange rates are
    there for every currency in use. Only then the total and the by-price report
    are published, both at once; otherwise the month's earlier reports stay in
    force. Closing a month again replaces its tables. Other months' are untouched.

    Returns one row per table: its number of rows, the reports' sum of amounts at the
    month's end, and whether it was published.
    """
    end = report_calendar("month", as_of, months).last_end
    quarantine = TableSet(tables.spark, month_folder(folder, end, "quarantine"), {
        QUARANTINE: unlabelled_rows(tables.ledger, tables.products, tables.prices)})
    quarantine.publish()
    reports = TableSet(tables.spark, month_folder(folder, end, "reports"), {
        "mrr_monthly": mrr_monthly(tables.ledger, tables.fx, as_of, months),
        "mrr_by_price_monthly": mrr_by_price(tables.ledger, tables.fx, tables.products, tables.prices, as_of, months)})

    closing = F.when(F.col("month_end") == F.lit(end), F.col("total_mrr_in_usd"))
    found = {name: reports.read(name).agg(F.count("*").alias("n"), F.sum(closing).alias("amount"), F.count(closing).alias("known")).first()
             for name in REPORTS}
    passed = found["mrr_monthly"].known > 0
    if passed:
        reports.publish()
    else:
        reports.withdraw()
    rows = [(name, found[name].n, found[name].amount or 0, passed) for name in REPORTS]
    rows.append((QUARANTINE, quarantine.read(QUARANTINE).count(), None, True))
    summary = tables.spark.createDataFrame([(name, n, None if amount is None else str(amount), done) for name, n, amount, done in rows],
                                           "table_name string, n_rows bigint, amount string, published boolean")
    return summary.select("table_name", "n_rows", F.col("amount").cast("decimal(31,2)").alias("amount_in_usd"), "published")


def month_folder(folder: str, end, part: str) -> str:
    return f"{folder.rstrip('/')}/{end:%Y-%m}/{part}"


def read_closed(tables: BillingTables, folder: str, as_of, name: str) -> DataFrame | None:
    """A published table of the last month that ended before ``as_of``; None if there is none."""
    end = report_calendar("month", as_of, 0).last_end
    return read_published(tables.spark, month_folder(folder, end, "quarantine" if name == QUARANTINE else "reports"), name)
