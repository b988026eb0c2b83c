"""Physical plans stay on the JVM, push filters to the scan and never window raw rows."""

import re

import pytest

import revmetrics.jobs as jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def plan_of(spark, folder, job):
    return plan_text(getattr(jobs, job)(spark, folder))


JOBS_WITHOUT_WRITES = ["mrr_weekly", "mrr_by_price_daily", "customer_mrr_monthly",
                       "mrr_monthly_as_loaded", "mrr_windowed_daily",
                       "subscription_item_mrr_history", "active_subscription_items_monthly"]


@pytest.mark.parametrize("job", JOBS_WITHOUT_WRITES)
def test_no_python_in_plan(spark, data_dir, job):
    text = plan_of(spark, f"{data_dir}/sf0.001", job)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PythonUDF" not in text


def test_ledger_scan_is_pruned_and_filtered(spark, data_dir):
    from revmetrics.plans.mrr import mrr_monthly
    from revmetrics.sources.tables import BillingTables
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    text = plan_text(mrr_monthly(t.ledger, t.fx, "2026-07-01", 24))
    scan = [line for line in text.splitlines() if "subscription_item_change_events" in line]
    assert scan, text
    assert "LessThan(local_event_timestamp" in scan[0]
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan[0]).group(1)
    assert set(f.split(":")[0] for f in read_schema.split(",")) == {
        "local_event_timestamp", "currency", "mrr_change"}


def test_series_window_runs_after_aggregation(spark, data_dir):
    from revmetrics.plans.by_series import mrr_by_price
    from revmetrics.sources.tables import BillingTables
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    df = mrr_by_price(t.ledger, t.fx, t.products, t.prices, "2026-07-01", 24)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Window" in text
    # Every window's input comes from an aggregate, never straight from a scan.
    for block in text.split("Window [")[1:]:
        below = block.split("\n", 1)[1]
        first_op = next(line for line in below.splitlines() if line.strip())
        assert "FileScan" not in first_op


def test_series_starts_reuse_the_ledger_exchange(spark, data_dir):
    from revmetrics.plans.by_series import mrr_by_price
    from revmetrics.sources.tables import BillingTables
    t = BillingTables(spark, f"{data_dir}/sf0.001")
    df = mrr_by_price(t.ledger, t.fx, t.products, t.prices, "2026-07-01", 24, "day")
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert "isFinalPlan=true" in final
    # The balances and the NULL rows before each series start read one shuffle of the ledger.
    assert len(re.findall(r"FileScan parquet \[local_event_timestamp", final)) == 1
    assert "ReusedExchange" in final


@pytest.mark.parametrize("job", [
    "mrr_by_currency_daily", "mrr_by_currency_monthly", "mrr_bridge_monthly", "mrr_monthly_by_reporting_currency",
    "late_rows_restatement", "zero_filled_balance", "mrr_windowed_daily", "mrr_windowed_monthly"])
def test_ledger_is_scanned_once(spark, data_dir, job):
    text = getattr(jobs, job)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[id#\d+,event_timestamp", text)) == 1


def test_many_periods_make_more_parts(spark, monkeypatch):
    from revmetrics.operators import series
    monkeypatch.setattr(series, "TASK_ROWS", 1000)
    labels = spark.range(100).withColumnRenamed("id", "price_id")
    changes = labels.selectExpr("price_id", "'usd' as currency", "0 as p", "1L as change")
    known = changes.join(labels.hint("shuffle_hash"), "price_id", "left_semi")
    dealt = series.by_series(known, labels, ["price_id"], 730)
    rows = dealt.selectExpr("price_id", "spark_partition_id() as part").collect()
    assert len(rows) == 100
    # so few changes would otherwise meet in one task, with all their periods
    assert len({r.part for r in rows}) > 30


@pytest.mark.parametrize(("job", "key"), [
    ("mrr_by_price_weekly", "product_id"), ("mrr_net_revenue_retention", "customer_id")])
def test_report_parts_follow_from_series_and_periods(spark, data_dir, monkeypatch, job, key):
    from revmetrics.operators import series
    monkeypatch.setattr(series, "TASK_ROWS", 100)
    text = plan_of(spark, f"{data_dir}/sf0.001", job)
    # parts of a fixed number are not merged by the size of the few changes
    dealt = re.findall(rf"hashpartitioning\({key}#\d+[^)]*, (\d+)\), REPARTITION_BY_NUM", text)
    assert dealt and min(map(int, dealt)) > 4
