"""The MRR bridge and the search for a report's definition."""

import datetime as dt
import os

import pytest

from revmetrics.plans.bridge import EFFECTS, mrr_bridge
from revmetrics.plans.definitions import definition_search
from revmetrics.plans.mrr import mrr_monthly
from revmetrics.sources.tables import BillingTables
from tests import fixture_ledger as fixture


def test_bridge_of_two_months_by_hand(spark):
    events = [  # made-up customers, one for each product name
        ("2023-12-05 10:00:00", "usd", "grows", "p", 1000), ("2024-02-05 10:00:00", "usd", "grows", "p", 500),
        ("2023-12-05 10:00:00", "eur", "stays", "p", 800), ("2023-12-05 10:00:00", "usd", "leaves", "p", 300),
        ("2024-02-07 10:00:00", "usd", "leaves", "p", -300), ("2023-11-05 10:00:00", "usd", "comes back", "p", 200),
        ("2023-12-06 10:00:00", "usd", "comes back", "p", -200), ("2024-02-08 10:00:00", "usd", "comes back", "p", 150),
        ("2024-02-29 23:59:59", "gbp", "new", "p", 80), ("2023-12-07 10:00:00", "usd", "shrinks", "p", 900),
        ("2024-02-09 10:00:00", "usd", "shrinks", "p", -100)]
    january, february = mrr_bridge(fixture.ledger(spark, events), fixture.fx(spark), fixture.AS_OF, 2).orderBy("month_end").collect()
    # 8.00 eur are 10.00 usd at 0.8, 4.00 at the 2.0 of 1 February, and 10.00 again a month later; 0.80 gbp are 1.00 usd
    assert [str(v) for v in january] == ["2024-01-31", "32.00", "-6.00", "0.00", "0.00", "0.00", "0.00", "0.00", "26.00"]
    assert [str(v) for v in february] == ["2024-02-29", "26.00", "6.00", "1.00", "1.50", "5.00", "-1.00", "-3.00", "35.50"]
    gap = mrr_bridge(fixture.ledger(spark, events), fixture.fx(spark, drop_keys={dt.date(2024, 2, 1): ["gbp"]}), fixture.AS_OF, 2)
    assert {str(r.month_end): r.closing_mrr is None for r in gap.collect()} == {"2024-01-31": False, "2024-02-29": True}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bridge_adds_up_to_the_change(spark, data_dir, name):
    t = BillingTables(spark, os.path.join(data_dir, name))
    rows = mrr_bridge(t.ledger, t.fx, "2026-07-01").collect()
    assert len(rows) == 24
    for r in rows:
        amounts = [r[effect] for effect in EFFECTS]
        assert (r.opening_mrr is None) == (r.closing_mrr is None)
        assert r.opening_mrr is None or r.opening_mrr + sum(amounts) == r.closing_mrr


def test_definition_is_found_in_one_pass_over_the_ledger(spark):
    ledger, fx = fixture.ledger(spark, [*fixture.EVENTS, fixture.EVENTS[3]]), fixture.fx(spark)
    repeated = ledger.unionByName(ledger.where("id = 'sice_001'"))
    expected = mrr_monthly(repeated.dropDuplicates(["id"]), fx, fixture.AS_OF, 2)
    found = definition_search(repeated, fx, expected, fixture.AS_OF, 2)
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert len(rows) == 24 and rows[1, "local", "once", "each"][2] and not rows[1, "local", "counted", "each"][2]
    # the repeated 10.01 eur are still there at the end of February, at 0.8 euros a dollar
    assert str(rows[1, "local", "counted", "each"][1]) == "12.51"


def test_search_scans_a_stored_ledger_once(spark, data_dir):
    t = BillingTables(spark, os.path.join(data_dir, "sf0.001"))
    expected = spark.createDataFrame([(dt.date(2026, 6, 30), None)], "month_end date, total_mrr_in_usd decimal(21,2)")
    plan = definition_search(t.ledger, t.fx, expected, "2026-07-01")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("local_event_timestamp#") > 0 and plan.count("Relation [id#") == 1
