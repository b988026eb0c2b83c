"""A nine-event ledger with hand-computed expectations.

The rows are made up for the tests: two products, three prices, three
currencies, changes at month boundaries, a rounding tie, a full churn on a
leap day and a series missing from the catalog.
"""

from __future__ import annotations

import datetime as dt
import json

from revmetrics.sources.schemas import FX_SCHEMA, LEDGER_SCHEMA, PRICES_SCHEMA, PRODUCTS_SCHEMA

AS_OF = "2024-03-03"

EVENTS = [
    # local time, currency, product, price, mrr_change
    ("2023-11-20 10:00:00", "usd", "a", "a1", 10000),
    ("2024-01-15 09:00:00", "eur", "a", "a2", 1001),
    ("2024-01-31 08:00:00", "usd", "a", "a1", -200),
    ("2024-01-31 23:59:59", "usd", "a", "a1", 500),
    ("2024-02-01 00:00:00", "gbp", "b", "b1", 2000),
    ("2024-02-10 12:00:00", "gbp", "a", "a1", 400),
    ("2024-02-20 12:00:00", "usd", "x", "x1", 700),
    ("2024-02-29 12:00:00", "eur", "a", "a2", -1001),
    ("2024-03-03 06:00:00", "usd", "b", "b1", 900),
]

UTC = dt.timezone.utc


def ledger_rows(events=EVENTS):
    rows = []
    for i, (ts, cur, prod, price, change) in enumerate(events):
        local = dt.datetime.fromisoformat(ts)
        instant = (local + dt.timedelta(hours=5)).replace(tzinfo=UTC)
        kind = "started" if change > 0 else "ended"
        rows.append((f"sice_{i:03d}", instant, local, instant + dt.timedelta(minutes=5),
                     f"cus_{prod}", f"si_{prod}_{price}_{cur}", prod, price, cur, kind,
                     1 if change > 0 else -1, change))
    return rows


def ledger(spark, events=EVENTS):
    return spark.createDataFrame(ledger_rows(events), LEDGER_SCHEMA)


def fx_rates(drop_days=(), drop_keys=None):
    """Daily rates 2023-11-01 .. 2024-03-03 with a few days changed."""
    drop_keys = drop_keys or {}
    special = {
        dt.date(2024, 1, 30): {"eur": 0.5},
        dt.date(2024, 2, 1): {"eur": 2.0},
        dt.date(2024, 2, 28): {"gbp": 0.4},
        dt.date(2024, 3, 1): {"gbp": 0.8},
    }
    rows = []
    day = dt.date(2023, 11, 1)
    while day <= dt.date(2024, 3, 3):
        if day not in drop_days:
            rates = {"usd": 1, "eur": 0.8, "gbp": 0.5}
            rates.update(special.get(day, {}))
            for key in drop_keys.get(day, ()):
                rates.pop(key)
            rows.append((day, json.dumps(rates)))
        day += dt.timedelta(days=1)
    return rows


def fx(spark, drop_days=(), drop_keys=None):
    return spark.createDataFrame(fx_rates(drop_days, drop_keys), FX_SCHEMA)


def products(spark):
    created = dt.datetime(2020, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([("a", "Alpha", True, created), ("b", "Beta", True, created)],
                                 PRODUCTS_SCHEMA)


def prices(spark, b1_product="b"):
    created = dt.datetime(2020, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([
        ("a1", "a", "Monthly", "usd", 1000, "month", 1, True, created),
        ("a2", "a", None, "eur", 1000, "month", 1, True, created),
        ("b1", b1_product, None, "gbp", 1000, "month", 1, True, created),
    ], PRICES_SCHEMA)
