"""Reports that follow from others, and approximate ones, against the exact reports behind them."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

import revmetrics.jobs as jobs
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def totals(spark, folder):
    return {r.month_end: r.total_mrr_in_usd for r in jobs.mrr_monthly(spark, folder).collect()}


@pytest.fixture(scope="module")
def price_amounts(spark, folder):
    """Amounts of all labelled prices that have one, by month end."""
    amounts = defaultdict(list)
    for r in jobs.mrr_by_price_monthly(spark, folder).where("total_mrr_in_usd is not null").collect():
        amounts[r.month_end].append(r.total_mrr_in_usd)
    return amounts


def test_change_is_the_difference_of_neighbouring_months(spark, folder, totals):
    ends = sorted(totals)
    for r in jobs.mrr_monthly_change(spark, folder).collect():
        before = totals[ends[ends.index(r.month_end) - 1]] if r.month_end != ends[0] else None
        assert r.total_mrr_in_usd == totals[r.month_end]
        assert r.change_in_usd == (None if None in (before, r.total_mrr_in_usd) else r.total_mrr_in_usd - before)


def test_gap_is_what_labelled_prices_leave_out(spark, folder, totals, price_amounts):
    found = jobs.mrr_by_price_gap_monthly(spark, folder).collect()
    assert {r.month_end for r in found} >= {d for d, v in totals.items() if v is not None}
    for r in found:
        labelled = sum(price_amounts[r.month_end], Decimal(0))
        assert (r.total_mrr_in_usd, r.labelled_mrr_in_usd) == (totals[r.month_end], labelled)
        assert r.gap_in_usd == (None if r.total_mrr_in_usd is None else r.total_mrr_in_usd - labelled)


def test_price_quantiles(spark, folder, price_amounts):
    found = {r.month_end: r for r in jobs.price_mrr_quantiles_approx(spark, folder).collect()}
    positive = {d: np.sort([float(v) for v in values if v > 0]) for d, values in price_amounts.items()}
    assert set(found) == {d for d, values in positive.items() if len(values)}
    for day, r in found.items():
        values = positive[day]
        assert r.n_prices == len(values)
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
            assert low - 1 <= share * len(values) <= high + 1


def test_active_customers(spark, folder):
    exact = dict(duck(folder).sql(
        "SELECT CAST(date_trunc('month', local_event_timestamp) AS DATE), count(DISTINCT customer_id) "
        "FROM subscription_item_change_events GROUP BY 1").fetchall())
    found = jobs.active_customers_monthly_approx(spark, folder).collect()
    assert {r.month_start for r in found} == {d for d in exact if dt.date(2024, 7, 1) <= d < dt.date(2026, 7, 1)}
    for r in found:
        assert abs(r.customers_estimate - exact[r.month_start]) <= max(2, 0.05 * exact[r.month_start])


def test_sql_with_parameters(spark, folder):
    text = "SELECT count(*), sum(mrr_change) FROM subscription_item_change_events WHERE currency = {} AND mrr_change > {}"
    [row] = jobs.adhoc_sql(spark, folder, text.format(":currency", ":least"), {"currency": "eur", "least": 100}).collect()
    assert [tuple(row)] == duck(folder).sql(text.format("'eur'", 100)).fetchall() and row[0] > 0
    by_currency = duck(folder).sql("SELECT currency, count(*), sum(mrr_change) FROM subscription_item_change_events GROUP BY 1").fetchall()
    assert {tuple(r) for r in jobs.adhoc_sql(spark, folder).collect()} == set(by_currency)


def test_flattened_documents_hold_both_reports(spark, folder, totals):
    documents = defaultdict(list)
    for r in jobs.report_json_flatten(spark, folder).collect():
        documents[r.filter].append(r)
    top = [(str(r.month_end), r.price_id, r.total_mrr_in_usd) for r in jobs.mrr_top_prices_monthly(spark, folder).collect()]
    expected = {None: [(str(day), None, amount) for day, amount in totals.items()], "top5": top}
    assert set(documents) == set(expected)
    for name, rows in documents.items():
        assert sorted(r.pos for r in rows) == list(range(len(rows)))
        found = {(r.month_end, r.price_id, Decimal(r.total_mrr_in_usd) if r.total_mrr_in_usd else None) for r in rows}
        assert found == set(expected[name]) and len(rows) == len(found)
