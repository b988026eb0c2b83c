"""Properties that hold whatever the data: grains agree, layout and splitting do not matter."""

import datetime as dt

from pyspark.sql import functions as F

from revmetrics.plans import mrr
from revmetrics.sources.tables import BillingTables


def test_month_and_week_values_equal_daily_values(spark, data_dir):
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    daily = {r.date: r.total_mrr_in_usd for r in mrr.mrr_daily(t.ledger, t.fx, "2026-07-01").collect()}
    weekly = mrr.mrr_weekly(t.ledger, t.fx, "2026-07-01").collect()
    for r in weekly:
        if r.week_end in daily:
            assert r.total_mrr_in_usd == daily[r.week_end]
    monthly = mrr.mrr_monthly(t.ledger, t.fx, "2026-07-01").collect()
    shared = [r for r in monthly if r.month_end in daily]
    assert len(shared) >= 20
    for r in shared:
        assert r.total_mrr_in_usd == daily[r.month_end]


def test_partitioning_and_order_do_not_matter(spark, data_dir):
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    base = mrr.mrr_monthly(t.ledger, t.fx, "2026-07-01").collect()
    shuffled = t.ledger.repartition(7, F.rand(3)).orderBy(F.rand(5))
    assert sorted(mrr.mrr_monthly(shuffled, t.fx, "2026-07-01").collect()) == sorted(base)


def test_splitting_an_event_changes_nothing(spark, data_dir):
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    half = F.floor(F.col("mrr_change") / 2).cast("long")
    first = t.ledger.withColumn("mrr_change", half)
    second = t.ledger.withColumn("mrr_change", F.col("mrr_change") - half)
    split = first.unionByName(second)
    assert sorted(mrr.mrr_monthly(split, t.fx, "2026-07-01").collect()) == \
        sorted(mrr.mrr_monthly(t.ledger, t.fx, "2026-07-01").collect())


def test_longer_window_keeps_shared_dates(spark, data_dir):
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    short = {r.month_end: r.total_mrr_in_usd for r in mrr.mrr_monthly(t.ledger, t.fx, "2026-07-01", 6).collect()}
    long = {r.month_end: r.total_mrr_in_usd for r in mrr.mrr_monthly(t.ledger, t.fx, "2026-07-01", 24).collect()}
    assert len(short) == 7
    for k, v in short.items():
        assert long[k] == v


def test_rows_after_as_of_never_matter(spark, data_dir):
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    cutoff = F.lit(dt.datetime(2026, 7, 1)).cast("timestamp_ntz")
    trimmed = t.ledger.where(F.col("local_event_timestamp") < cutoff)
    assert sorted(mrr.mrr_monthly(trimmed, t.fx, "2026-07-01").collect()) == \
        sorted(mrr.mrr_monthly(t.ledger, t.fx, "2026-07-01").collect())
