"""Closing a month on the small hand-made tables."""

import datetime as dt

from revmetrics.plans.close import QUARANTINE, REPORTS, close_month, read_closed
from revmetrics.sources.tables import BillingTables, table_path
from tests import fixture_ledger as fixture


def land(spark, folder, **fx_options):
    tables = {"subscription_item_change_events": fixture.ledger(spark), "exchange_rates_from_usd": fixture.fx(spark, **fx_options),
              "products": fixture.products(spark), "prices": fixture.prices(spark)}
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return BillingTables(spark, folder)


def published(tables, folder):
    return {name: sorted(map(str, table.collect())) if (table := read_closed(tables, folder, fixture.AS_OF, name)) else None
            for name in [*REPORTS, QUARANTINE]}


def test_reports_are_published_together_or_not_at_all(spark, work):
    folder = f"{work}/published"
    broken = land(spark, f"{work}/broken", drop_days=[dt.date(2024, 3, 1)])
    rows = {r.table_name: tuple(r)[1:] for r in close_month(broken, folder, fixture.AS_OF, 2).collect()}
    assert [rows[name][1:] for name in REPORTS] == [(0, False)] * 2 and rows["mrr_monthly"][0] == 3
    assert rows[QUARANTINE] == (1, None, True)
    assert [published(broken, folder)[name] for name in REPORTS] == [None, None]

    whole = land(spark, f"{work}/whole")
    first = close_month(whole, folder, fixture.AS_OF, 2).collect()
    after_first = published(whole, folder)
    amounts = {r.table_name: (str(r.amount_in_usd), r.published) for r in first}
    # 110.00 + 7.00 usd and 24.00 gbp at 0.8, of which x1 is in no catalog
    assert amounts == {"mrr_monthly": ("140.00", True), "mrr_by_price_monthly": ("133.00", True), QUARANTINE: ("None", True)}
    assert len(after_first["mrr_monthly"]) == 3

    assert close_month(whole, folder, fixture.AS_OF, 2).collect() == first
    assert published(whole, folder) == after_first
    close_month(broken, folder, fixture.AS_OF, 2)
    assert published(whole, folder) == after_first
