"""Vintage jobs against brute-force recomputation from filtered ledgers."""

import datetime as dt

from pyspark.sql import functions as F

from revmetrics.plans import mrr, vintages
from revmetrics.sources.tables import BillingTables

AS_OF = "2026-07-01"


def utc(day):
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def test_as_loaded_matches_filtered_reruns(spark, data_dir):
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    got = {(r.cutoff, r.month_end): r.total_mrr_in_usd
           for r in vintages.mrr_monthly_as_loaded(t.ledger, t.fx, AS_OF).collect()}
    assert len(got) == 324
    for cutoff in [dt.date(2024, 8, 1), dt.date(2025, 3, 1), dt.date(2026, 7, 1)]:
        landed = t.ledger.where(F.col("loaded_at") < utc(cutoff))
        expected = {r.month_end: r.total_mrr_in_usd
                    for r in mrr.mrr_monthly(landed, t.fx, AS_OF).collect()
                    if r.month_end < cutoff}
        assert {k[1]: v for k, v in got.items() if k[0] == cutoff} == expected


def test_restatement_matches_filtered_reruns(spark, data_dir):
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    got = {r.month_end: r for r in vintages.late_rows_restatement(t.ledger, t.fx, AS_OF).collect()}
    final = {r.month_end: r.total_mrr_in_usd for r in mrr.mrr_monthly(t.ledger, t.fx, AS_OF).collect()}
    for month_end in [dt.date(2024, 6, 30), dt.date(2025, 1, 31), dt.date(2026, 6, 30)]:
        cutoff = month_end + dt.timedelta(days=4)
        landed = t.ledger.where(F.col("loaded_at") < utc(cutoff))
        first = {r.month_end: r.total_mrr_in_usd
                 for r in mrr.mrr_monthly(landed, t.fx, AS_OF).collect()}[month_end]
        row = got[month_end]
        assert row.first_reported == first and row.final == final[month_end]
        if first is not None and row.final is not None:
            assert row.restated == row.final - first
        day_end = F.lit(dt.datetime.combine(month_end + dt.timedelta(days=1), dt.time())) \
            .cast("timestamp_ntz")
        late = t.ledger.where((F.col("local_event_timestamp") < day_end)
                              & (F.col("loaded_at") >= utc(cutoff))).count()
        assert row.late_rows == late


def test_reporting_currency_usd_equals_monthly(spark, data_dir):
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    by_currency = {r.month_end: r.total_mrr for r in
                   mrr.mrr_by_reporting_currency(t.ledger, t.fx, AS_OF).collect()
                   if r.reporting_currency == "usd"}
    eur = {r.month_end: r.total_mrr for r in
           mrr.mrr_by_reporting_currency(t.ledger, t.fx, AS_OF).collect()
           if r.reporting_currency == "eur"}
    assert by_currency == {r.month_end: r.total_mrr_in_usd
                           for r in mrr.mrr_monthly(t.ledger, t.fx, AS_OF).collect()}
    assert eur == {r.month_end: r.total_mrr_in_eur
                   for r in mrr.mrr_monthly(t.ledger, t.fx, AS_OF, currency="eur").collect()}
