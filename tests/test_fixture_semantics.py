"""Hand-computed results on the nine-event ledger."""

import datetime as dt
from decimal import Decimal

from revmetrics.plans import by_series, mrr, windowed
from tests import fixture_ledger as fx9

D = dt.date


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_month_end_totals(spark):
    out = mrr.mrr_monthly(fx9.ledger(spark), fx9.fx(spark), fx9.AS_OF, months=2)
    assert as_dict(out, "month_end", "total_mrr_in_usd") == {
        D(2023, 12, 31): Decimal("100.00"),
        D(2024, 1, 31): Decimal("108.01"),
        D(2024, 2, 29): Decimal("140.00"),
    }


def test_daily_totals_span_and_ends(spark):
    out = as_dict(mrr.mrr_daily(fx9.ledger(spark), fx9.fx(spark), fx9.AS_OF, months=2),
                  "date", "total_mrr_in_usd")
    assert len(out) == 62
    assert min(out) == D(2024, 1, 1) and out[D(2024, 1, 1)] == Decimal("100.00")
    assert max(out) == D(2024, 3, 2) and out[D(2024, 3, 2)] == Decimal("158.00")


def test_missing_fx_day_drops_only_that_day(spark):
    out = as_dict(mrr.mrr_daily(fx9.ledger(spark), fx9.fx(spark, drop_days={D(2024, 1, 16)}),
                                fx9.AS_OF, months=2), "date", "total_mrr_in_usd")
    assert D(2024, 1, 15) not in out
    assert out[D(2024, 1, 16)] == Decimal("112.51")


def test_missing_currency_rate_nulls_the_month(spark):
    rates = fx9.fx(spark, drop_keys={D(2024, 3, 1): ["gbp"]})
    out = as_dict(mrr.mrr_monthly(fx9.ledger(spark), rates, fx9.AS_OF, months=2),
                  "month_end", "total_mrr_in_usd")
    assert out[D(2024, 2, 29)] is None
    assert out[D(2024, 1, 31)] == Decimal("108.01")


def test_by_price_series(spark):
    out = by_series.mrr_by_price(fx9.ledger(spark), fx9.fx(spark), fx9.products(spark),
                                 fx9.prices(spark), fx9.AS_OF, months=2)
    got = {(r.price_id, r.month_end): r.total_mrr_in_usd for r in out.collect()}
    assert got == {
        ("a1", D(2023, 12, 31)): Decimal("100.00"),
        ("a1", D(2024, 1, 31)): Decimal("103.00"),
        ("a1", D(2024, 2, 29)): Decimal("108.00"),
        ("a2", D(2023, 12, 31)): None,
        ("a2", D(2024, 1, 31)): Decimal("5.01"),
        ("a2", D(2024, 2, 29)): Decimal("0.00"),
        ("b1", D(2023, 12, 31)): None,
        ("b1", D(2024, 1, 31)): None,
        ("b1", D(2024, 2, 29)): Decimal("25.00"),
    }
    labels = {r.price_id: (r.product_name, r.price_nickname) for r in out.collect()}
    assert labels == {"a1": ("Alpha", "Monthly"), "a2": ("Alpha", None), "b1": ("Beta", None)}


def test_catalog_mismatch_drops_series(spark):
    out = by_series.mrr_by_price(fx9.ledger(spark), fx9.fx(spark), fx9.products(spark),
                                 fx9.prices(spark, b1_product="a"), fx9.AS_OF, months=2)
    assert {r.price_id for r in out.collect()} == {"a1", "a2"}


def test_null_price_counts_in_total_not_by_price(spark):
    events = fx9.EVENTS + [("2024-02-05 12:00:00", "usd", "a", None, 1000)]
    led = fx9.ledger(spark, events)
    total = as_dict(mrr.mrr_monthly(led, fx9.fx(spark), fx9.AS_OF, months=2),
                    "month_end", "total_mrr_in_usd")
    assert total[D(2024, 2, 29)] == Decimal("150.00")
    by_price = by_series.mrr_by_price(led, fx9.fx(spark), fx9.products(spark),
                                      fx9.prices(spark), fx9.AS_OF, months=2)
    assert by_price.count() == 9


def test_top_series(spark):
    top = by_series.mrr_top_prices(fx9.ledger(spark), fx9.fx(spark), fx9.products(spark),
                                   fx9.prices(spark), fx9.AS_OF, months=2, n=2)
    ranks = {r.price_id: r.series_rank for r in top.collect()}
    assert ranks == {"a1": 1, "b1": 2}
    assert top.count() == 6


def test_windowed_variant(spark):
    out = as_dict(windowed.mrr_windowed_monthly(fx9.ledger(spark), fx9.fx(spark), fx9.AS_OF,
                                                months=3), "month_end", "total_mrr_in_usd")
    assert out == {"2023-12-31": "100.00", "2024-01-31": "123.02",
                   "2024-02-29": "170.00", "2024-03-31": "167.00"}


def test_windowed_variant_missing_previous_day_row(spark):
    rates = fx9.fx(spark, drop_days={D(2024, 2, 28)})
    out = as_dict(windowed.mrr_windowed_monthly(fx9.ledger(spark), rates, fx9.AS_OF, months=3),
                  "month_end", "total_mrr_in_usd")
    assert out["2024-02-29"] == "110.00"


def test_empty_ledger(spark):
    empty = fx9.ledger(spark, [])
    monthly = mrr.mrr_monthly(empty, fx9.fx(spark), fx9.AS_OF, months=2).collect()
    assert len(monthly) == 3 and all(r.total_mrr_in_usd is None for r in monthly)
    assert by_series.mrr_by_price(empty, fx9.fx(spark), fx9.products(spark), fx9.prices(spark),
                                  fx9.AS_OF, months=2).count() == 0
