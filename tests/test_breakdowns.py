"""Billing-interval breakdown, top price movers and cohort retention.

Hand-computed results on the nine-event ledger, plus checks on the billing
tables against the total report and a brute-force ranking.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

import revmetrics.jobs as jobs
from revmetrics.plans import by_series, cohorts
from tests import fixture_ledger as fx9

D = dt.date


def test_interval_breakdown_adds_up_to_the_total(spark):
    out = by_series.mrr_by_interval(fx9.ledger(spark), fx9.fx(spark), fx9.prices(spark),
                                    fx9.AS_OF, months=2)
    got = {(r.month_end, r.recurring_interval, r.recurring_interval_count): r.total_mrr_in_usd
           for r in out.collect()}
    assert got == {
        (D(2023, 12, 31), "month", 1): Decimal("100.00"),
        (D(2024, 1, 31), "month", 1): Decimal("108.01"),
        (D(2024, 2, 29), "month", 1): Decimal("133.00"),
        # x1 is not in the catalog and starts in February.
        (D(2024, 2, 29), "unknown", None): Decimal("7.00"),
    }


def test_interval_of_a_repeated_price_counts_once(spark):
    created = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    doubled = fx9.prices(spark).unionByName(spark.createDataFrame(
        [("a1", "a", "Monthly", "usd", 12000, "year", 1, True, created)], fx9.PRICES_SCHEMA))
    out = by_series.mrr_by_interval(fx9.ledger(spark), fx9.fx(spark), doubled, fx9.AS_OF,
                                    months=2)
    feb = {(r.recurring_interval, r.recurring_interval_count): r.total_mrr_in_usd
           for r in out.collect() if r.month_end == D(2024, 2, 29)}
    # a1 keeps the smaller interval ("month" < "year"), so nothing is counted twice.
    assert feb == {("month", 1): Decimal("133.00"), ("unknown", None): Decimal("7.00")}


def test_top_movers(spark):
    out = by_series.mrr_top_price_movers(fx9.ledger(spark), fx9.fx(spark), fx9.products(spark),
                                         fx9.prices(spark), fx9.AS_OF, months=2, n=10)
    rows = [(r.mover_rank, r.price_id, r.previous_total_mrr_in_usd, r.total_mrr_in_usd,
             r.change_in_usd) for r in out.collect()]
    assert sorted(rows) == [
        (1, "b1", None, Decimal("25.00"), Decimal("25.00")),
        (2, "a2", Decimal("5.01"), Decimal("0.00"), Decimal("-5.01")),
        (3, "a1", Decimal("103.00"), Decimal("108.00"), Decimal("5.00")),
    ]
    ends = {(r.previous_month_end, r.month_end) for r in out.collect()}
    assert ends == {(D(2024, 1, 31), D(2024, 2, 29))}


def test_top_movers_skip_a_month_end_without_rates(spark):
    # Without the FX row of 2024-03-01 February has no amounts: January is compared with December.
    rates = fx9.fx(spark, drop_days={D(2024, 3, 1)})
    out = by_series.mrr_top_price_movers(fx9.ledger(spark), rates, fx9.products(spark),
                                         fx9.prices(spark), fx9.AS_OF, months=2, n=1)
    (row,) = out.collect()
    assert (row.price_id, row.previous_month_end, row.month_end, row.change_in_usd) == (
        "a2", D(2023, 12, 31), D(2024, 1, 31), Decimal("5.01"))


COHORT_EVENTS = [
    # Made-up changes: local time, currency, product (one customer each), price, mrr_change.
    ("2023-11-20 10:00:00", "usd", "a", "a1", 10000),  # before the window: no cohort
    ("2024-01-05 09:00:00", "usd", "c", "c1", 1000),
    ("2024-01-20 09:00:00", "eur", "d", "d1", 800),     # 800 / 2.0 on 2024-02-01 = 400
    ("2024-02-03 09:00:00", "usd", "e", "e1", 300),
    ("2024-02-10 09:00:00", "usd", "c", "c1", 500),     # expansion
    ("2024-02-15 09:00:00", "eur", "d", "d1", -800),    # churn
]


def test_cohort_retention(spark):
    out = cohorts.net_revenue_retention(fx9.ledger(spark, COHORT_EVENTS), fx9.fx(spark),
                                        fx9.AS_OF, months=2)
    got = {(r.cohort_month, r.month_end): (r.months_since_start, r.customers,
                                           r.starting_mrr_in_usd, r.mrr_in_usd,
                                           round(r.net_revenue_retention, 6))
           for r in out.collect()}
    assert got == {
        (D(2024, 1, 1), D(2024, 1, 31)): (0, 2, Decimal("14.00"), Decimal("14.00"), 1.0),
        (D(2024, 1, 1), D(2024, 2, 29)): (1, 2, Decimal("14.00"), Decimal("15.00"),
                                          round(1500 / 1400, 6)),
        (D(2024, 2, 1), D(2024, 2, 29)): (0, 1, Decimal("3.00"), Decimal("3.00"), 1.0),
    }


def _sf(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_intervals_match_total_within_rounding(spark, name):
    folder = _sf(name)
    total = {r.month_end: r.total_mrr_in_usd for r in jobs.mrr_monthly(spark, folder).collect()}
    parts = {}
    for r in jobs.mrr_by_interval_monthly(spark, folder).collect():
        parts.setdefault(r.month_end, []).append(r.total_mrr_in_usd)
    assert set(parts) == {d for d, v in total.items() if v is not None}
    for day, amounts in parts.items():
        # Each interval and currency rounds once: at most half a cent each apart.
        assert abs(sum(amounts) - total[day]) <= Decimal("0.01") * len(amounts) * 10 / 2


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_top_movers_match_brute_force(spark, name):
    folder = _sf(name)
    by_price = jobs.mrr_by_price_monthly(spark, folder).collect()
    ends = sorted({r.month_end for r in by_price})
    prev_end, last_end = ends[-2], ends[-1]
    amounts = {}
    for r in by_price:
        amounts.setdefault((r.product_id, r.price_id), {})[r.month_end] = r.total_mrr_in_usd
    moves = []
    for key, series in amounts.items():
        change = (series.get(last_end) or 0) - (series.get(prev_end) or 0)
        if change != 0:
            moves.append((-abs(change), key[0], key[1], change))
    expected = [(m[1], m[2], m[3]) for m in sorted(moves)[:10]]
    out = jobs.mrr_by_price_monthly_top_movers(spark, folder).orderBy("mover_rank").collect()
    assert [(r.product_id, r.price_id, r.change_in_usd) for r in out] == expected
    assert [r.mover_rank for r in out] == list(range(1, 11))
