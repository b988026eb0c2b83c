"""Filled exchange rates on the small hand-made rate table."""

import datetime as dt
import json

from revmetrics.plans.fx import as_fx_table, fx_rates_filled
from revmetrics.plans.mrr import mrr_monthly
from tests import fixture_ledger as fixture

JAN_30, FEB_1 = dt.date(2024, 1, 30), dt.date(2024, 2, 1)


def test_gaps_and_unusable_values_take_the_latest_earlier_rate(spark):
    rows = [(day, text) for day, text in fixture.fx_rates(drop_days=[dt.date(2024, 1, 31), FEB_1]) if day >= dt.date(2024, 1, 28)]
    rows[1] = (rows[1][0], json.dumps({"usd": 1, "eur": -1, "GBP": 3}))
    rows[2] = (rows[2][0], ' {"eur": "0.5", "usd": "x"}')
    raw = spark.createDataFrame(rows, "date date, buy_currency_exchange_rates string")
    found = {(r.date.day, r.currency): (r.rate_per_usd, r.rate_date and r.rate_date.day, r.days_carried)
             for r in fx_rates_filled(fixture.ledger(spark), raw, FEB_1).collect()}
    assert len(found) == 5 * 3
    assert [found[day, "eur"] for day in (28, 29, 30, 31, 1)] == [(0.8, 28, 0), (0.8, 28, 1), (0.5, 30, 0), (0.5, 30, 1), (0.5, 30, 2)]
    assert [found[day, "gbp"] for day in (28, 29, 1)] == [(0.5, 28, 0), (0.5, 28, 1), (0.5, 28, 4)]
    assert [found[day, "usd"] for day in (28, 30, 1)] == [(1.0, 28, 0), (1.0, 29, 1), (1.0, 29, 3)]


def test_no_rate_before_the_first_usable_one(spark):
    raw = spark.createDataFrame([(JAN_30, '{"usd": 1}'), (dt.date(2024, 1, 31), '{"usd": 1, "eur": 2}')], fixture.FX_SCHEMA)
    found = {(r.date.day, r.currency): r.rate_per_usd for r in fx_rates_filled(fixture.ledger(spark), raw, FEB_1).collect()}
    assert found[30, "eur"] is None and found[31, "eur"] == found[1, "eur"] == 2.0 and found[1, "gbp"] is None
    assert fx_rates_filled(fixture.ledger(spark), raw.limit(0), FEB_1).count() == 0


def test_report_runs_on_the_filled_table(spark):
    ledger = fixture.ledger(spark)
    gap = fixture.fx(spark, drop_days=[FEB_1])
    filled = as_fx_table(fx_rates_filled(ledger, gap, fixture.AS_OF))
    before = {r.month_end: r[1] for r in mrr_monthly(ledger, gap, fixture.AS_OF, 1).collect()}
    after = {r.month_end: r[1] for r in mrr_monthly(ledger, filled, fixture.AS_OF, 1).collect()}
    january, february = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    assert before[january] is None and after[february] == before[february]
    # 103.00 usd, and 10.01 eur at the rate of 31 January, 0.8 euros a dollar
    assert str(after[january]) == "115.51"
