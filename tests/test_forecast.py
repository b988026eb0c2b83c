"""The month-end forecast against a least-squares fit done with numpy."""

import math
import os
from decimal import Decimal

import numpy as np
import pytest

import revmetrics.jobs as jobs
from revmetrics.plans import forecast
from tests import fixture_ledger as fx9


def cents(amount):
    return int(amount * 100)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_matches_least_squares(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    totals = sorted((r.month_end, r.total_mrr_in_usd)
                    for r in jobs.mrr_monthly(spark, folder).collect())
    points = [(p, cents(v)) for p, (_, v) in enumerate(totals) if v is not None]
    x = np.array([p for p, _ in points], dtype=float)
    y = np.array([v for _, v in points], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    sigma = math.sqrt(float(np.sum((y - (intercept + slope * x)) ** 2)) / max(len(x) - 2, 1))
    out = sorted(jobs.mrr_forecast(spark, folder).collect(), key=lambda r: r.month_end)
    assert len(out) == 6 and out[0].month_end > totals[-1][0]
    for k, row in enumerate(out):
        p = len(totals) + k
        point = intercept + slope * p
        assert row.n_history == len(points)
        # Rounding to whole cents may differ by one where float sums differ in the last bits.
        assert abs(cents(row.forecast_mrr_in_usd) - point) <= 1
        assert abs(cents(row.lower_mrr_in_usd) - (point - 2 * sigma)) <= 1
        assert abs(cents(row.upper_mrr_in_usd) - (point + 2 * sigma)) <= 1
        assert abs(cents(row.monthly_trend_in_usd) - slope) <= 1


def test_forecast_without_history(spark):
    out = forecast.mrr_forecast(fx9.ledger(spark, []), fx9.fx(spark), fx9.AS_OF, months=2).collect()
    assert len(out) == 6
    assert all(r.forecast_mrr_in_usd is None and r.n_history == 0 for r in out)


def test_forecast_through_two_points_has_no_band(spark):
    out = forecast.mrr_forecast(fx9.ledger(spark), fx9.fx(spark), fx9.AS_OF, months=1,
                                horizon=1).collect()
    # Month ends 2024-01-31 (108.01) and 2024-02-29 (140.00): the line through both.
    (row,) = out
    assert row.n_history == 2
    assert row.forecast_mrr_in_usd == Decimal("171.99")
    assert row.lower_mrr_in_usd == row.upper_mrr_in_usd == row.forecast_mrr_in_usd
