"""Report documents, CSV files, flattening and reconciliation."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from revmetrics.operators.reconcile import diff, verdict
from revmetrics.plans import reports
from revmetrics.sources.results import read_reports, to_report, write_report_json
from tests import fixture_ledger as fx9


def monthly_rows(spark):
    return spark.createDataFrame(
        [(dt.date(2024, 1, 31), Decimal("10.50")), (dt.date(2024, 3, 31), None),
         (dt.date(2024, 2, 29), Decimal("-3.00"))],
        "month_end date, total_mrr_in_usd decimal(21,2)")


def test_render_and_report_order(spark):
    rows = reports.render_monthly(monthly_rows(spark))
    report = to_report(rows, {"metric": "mrr", "grain": "month"}, reports.TOTAL_COLUMNS,
                       order=["-month_end"],
                       pivot={"colKey": "month_end", "valueKey": "total_mrr_in_usd"}).first()
    assert [tuple(r) for r in report.data] == [
        ("2024-03-31", ""), ("2024-02-29", "-3.00"), ("2024-01-31", "10.50")]
    assert report.columns == ["month_end", "total_mrr_in_usd"]
    assert report.pivot.asDict() == {"colKey": "month_end", "valueKey": "total_mrr_in_usd"}


def test_by_price_report_orders_by_rank_then_newest(spark, work):
    doc = reports.mrr_by_price_report(fx9.ledger(spark), fx9.fx(spark), fx9.products(spark),
                                      fx9.prices(spark), fx9.AS_OF, months=2, n=2).first()
    assert doc.filter == "top2" and doc.dimensions == ["price"]
    assert [(r.price_id, r.month_end, r.total_mrr_in_usd) for r in doc.data] == [
        ("a1", "2024-02-29", "108.00"), ("a1", "2024-01-31", "103.00"),
        ("a1", "2023-12-31", "100.00"), ("b1", "2024-02-29", "25.00"),
        ("b1", "2024-01-31", ""), ("b1", "2023-12-31", "")]
    assert doc.data[0].price_nickname == "Monthly" and doc.data[3].price_nickname == ""


def test_report_json_round_trip(spark, work):
    rows = reports.render_monthly(monthly_rows(spark))
    report = to_report(rows, {"metric": "mrr", "grain": "month"}, reports.TOTAL_COLUMNS,
                       order=["-month_end"])
    write_report_json(report, f"{work}/total")
    text = spark.read.text(f"{work}/total").collect()
    assert len(text) == 1 and json.loads(text[0].value)["data"][0]["total_mrr_in_usd"] == ""
    flat = read_reports(spark, f"{work}/total").orderBy("pos").collect()
    assert [(r.pos, r.month_end, r.total_mrr_in_usd, r.price_id, r.filter) for r in flat] == [
        (0, "2024-03-31", "", None, None), (1, "2024-02-29", "-3.00", None, None),
        (2, "2024-01-31", "10.50", None, None)]


def test_csv_round_trip_keeps_empty_fields(spark, work):
    rows = reports.render_monthly(monthly_rows(spark), null_as=None)
    back = reports.csv_round_trip(rows, f"{work}/csv").collect()
    assert sorted(tuple(r) for r in back) == [
        ("2024-01-31", "10.50"), ("2024-02-29", "-3.00"), ("2024-03-31", "")]
    header = spark.read.text(f"{work}/csv").first().value
    assert header == "month_end,total_mrr_in_usd"


def test_csv_round_trip_of_no_rows(spark, work):
    rows = reports.render_monthly(monthly_rows(spark).where(F.lit(False)), null_as=None)
    assert reports.csv_round_trip(rows, f"{work}/empty").count() == 0


def test_diff_and_verdict(spark):
    schema = "month_end string, total_mrr_in_usd string"
    actual = spark.createDataFrame([("a", "1.00"), ("b", "2.00"), ("c", None)], schema)
    expected = spark.createDataFrame([("a", "1.00"), ("b", "2.50"), ("d", "4.00"),
                                      ("c", None)], schema)
    got = sorted(tuple(r) for r in diff(actual, expected, ["month_end"]).collect())
    assert got == [("b", "unequal", "total_mrr_in_usd", "2.00", "2.50"),
                   ("d", "missing", None, None, "4.00")]
    assert tuple(verdict(actual, actual, "same").first()) == ("same", "success", 0, 0)
    assert tuple(verdict(actual, expected, "other").first()) == ("other", "fail", 2, 1)
    twice = actual.unionByName(actual.limit(1))
    assert tuple(verdict(twice, actual).first()) == ("fail", 0, 1)
    renamed = actual.withColumnRenamed("total_mrr_in_usd", "amount")
    assert verdict(renamed, actual).first().status == "fail"
