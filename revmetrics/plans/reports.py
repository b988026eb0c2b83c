"""Report documents and result files built from the MRR reports.

A report document is one row: metadata, the ordered text rows under
``data``, the column list and pivot hints. Amounts are text with exactly two
decimals and no separators, dates ``YYYY-MM-DD``, and a missing value ``''``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmetrics.functions.money import format_amount, format_date
from revmetrics.plans.by_series import mrr_top_prices
from revmetrics.plans.mrr import mrr_monthly
from revmetrics.sources.results import read_result_csv, to_report, write_result_csv

TOTAL_COLUMNS = ["month_end", "total_mrr_in_usd"]
BY_PRICE_COLUMNS = ["product_name", "price_nickname", "month_end", "product_id", "price_id",
                    "total_mrr_in_usd"]


def render_monthly(monthly: DataFrame, null_as: str | None = "") -> DataFrame:
    """The monthly total as text rows: ``(month_end, total_mrr_in_usd)``."""
    return monthly.select(format_date(F.col("month_end")).alias("month_end"),
                          format_amount(F.col("total_mrr_in_usd"), null_as)
                          .alias("total_mrr_in_usd"))


def mrr_report(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24) -> DataFrame:
    """The monthly total report as one document, newest month end first."""
    rows = render_monthly(mrr_monthly(ledger, fx, as_of, months))
    return to_report(rows, {"metric": "mrr", "grain": "month"}, TOTAL_COLUMNS,
                     order=["-month_end"],
                     pivot={"colKey": "month_end", "valueKey": "total_mrr_in_usd"})


def mrr_by_price_report(ledger, fx, products, prices, as_of, months: int = 24,
                        n: int = 5) -> DataFrame:
    """The top-``n`` by-price report as one document, by series rank then newest first."""
    top = mrr_top_prices(ledger, fx, products, prices, as_of, months, n)
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in BY_PRICE_COLUMNS}
    text["month_end"] = format_date(F.col("month_end"))
    text["total_mrr_in_usd"] = format_amount(F.col("total_mrr_in_usd"))
    rows = top.select("series_rank", *[text[c].alias(c) for c in BY_PRICE_COLUMNS])
    return to_report(rows, {"metric": "mrr", "dimensions": ["price"], "grain": "month",
                            "filter": f"top{n}"},
                     BY_PRICE_COLUMNS, order=["series_rank", "-month_end"],
                     pivot={"colKey": "month_end", "valueKey": "total_mrr_in_usd",
                            "groupKey": "price_nickname"})


def report_order(amount: str = "total_mrr_in_usd", period: str = "month_end") -> list[Column]:
    """Order of the by-price report: newest period first, then the largest amounts.

    NULL amounts come last in their period; ties follow the ids' UTF-8 bytes.
    """
    return [F.desc(period), F.desc_nulls_last(amount), F.asc("product_id"), F.asc("price_id")]


def pivot_report(rows: DataFrame, col_key: str, value_key: str, group_keys: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """One row per group and one column per value of ``col_key`` listed in ``columns``.

    The list fixes the result's columns, whatever values occur, and saves a pass
    to find them. A group without a row for a column has NULL there. Groups are
    told apart by all ``group_keys``: two series with the same (or no) label
    stay apart if their ids are among the keys. A date is named ``YYYY-MM-DD``.
    """
    keyed = rows.withColumn(col_key, F.col(col_key).cast("string"))
    return keyed.groupBy(*group_keys).pivot(col_key, list(columns)).agg(F.max(value_key))


def csv_round_trip(rows: DataFrame, path: str) -> DataFrame:
    """Write text rows as a CSV folder with a header, then read the folder back.

    NULL values are written as empty fields and come back as ``''``.
    """
    write_result_csv(rows, path)
    return read_result_csv(rows.sparkSession, path, rows.columns)


def mrr_csv_export(ledger: DataFrame, fx: DataFrame, as_of, path: str,
                   months: int = 24) -> DataFrame:
    """Store the monthly total as CSV at ``path`` and hand back the rows as read."""
    rows = render_monthly(mrr_monthly(ledger, fx, as_of, months), null_as=None)
    return csv_round_trip(rows, path)
