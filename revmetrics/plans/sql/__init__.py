"""DuckDB statements that define what some jobs return, straight from their definitions.

They state each result independently of the Spark plans (a balance is the
sum of all changes up to a date, with no running window or bucketing) and are
used to test the jobs. Each ``<name>.sql`` file is a template whose
``{as_of}``-style fields take the report parameters.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from revmetrics.functions.calendar import add_months, as_date

# Period lists the templates can be given as ``{periods}``, each as column ``d``.
MONTH_ENDS = ("SELECT CAST(last_day(DATE '{first_month}' + to_months(CAST(i AS INTEGER))) "
              "AS DATE) AS d FROM range({n_months}) t(i)")
DAYS = ("SELECT CAST(g AS DATE) AS d FROM generate_series(TIMESTAMP '{window_start}', "
        "TIMESTAMP '{window_end}', INTERVAL 1 DAY) t(g)")
SUNDAYS = DAYS + " WHERE isodow(CAST(g AS DATE)) = 7"

# Job name -> (template file named for what it computes, extra parameters).
ORACLES = {
    "mrr_monthly": ("mrr_monthly_total", {}),
    "mrr_monthly_eur": ("mrr_monthly_total", {"target": "eur"}),
    "mrr_daily": ("mrr_daily_total", {}),
    "mrr_weekly": ("mrr_weekly_total", {}),
    "mrr_by_price_monthly": ("mrr_by_price_labelled", {"periods": MONTH_ENDS,
                                                       "label": "month_end"}),
    "mrr_by_price_monthly_eur": ("mrr_by_price_labelled", {"periods": MONTH_ENDS,
                                                           "label": "month_end",
                                                           "target": "eur"}),
    "mrr_by_price_weekly": ("mrr_by_price_labelled", {"periods": SUNDAYS, "label": "week_end"}),
    "customer_mrr_monthly": ("customer_mrr_at_month_ends", {}),
    "mrr_by_currency_monthly": ("native_balances_at_month_ends", {}),
    "mrr_by_currency_daily": ("native_balances_daily", {}),
    "daily_changes": ("changes_per_local_day", {}),
    "daily_changes_by_price": ("changes_per_local_day_and_price", {}),
    "daily_changes_in_zone": ("changes_per_tokyo_day", {}),
    "running_balance": ("running_balance_per_day", {}),
    "opening_balance": ("opening_balance_before_window", {}),
    "zero_filled_balance": ("zero_filled_daily_balance", {}),
    "mrr_windowed_daily": ("variant_daily_total", {}),
    "price_catalog_labels": ("price_labels_from_catalog", {}),
    "fx_rates_daily": ("numeric_rates_per_day", {}),
    "mrr_bridge_monthly": ("mrr_bridge_per_month", {}),
    "mrr_definition_search": ("mrr_definitions_compared", {}),
    "fx_rates_filled": ("rates_carried_forward", {}),
    "ledger_segments": ("series_inventory", {}),
    "ledger_repeated_ids": ("repeated_event_ids", {}),
    "subscription_item_balances": ("item_balances_before_as_of", {}),
    "subscription_item_mrr_history": ("item_running_mrr", {}),
    "mrr_movements_monthly": ("movements_per_month", {}),
    "active_subscription_items_monthly": ("paying_items_at_month_ends", {}),
    "unlabelled_ledger_rows": ("unlabelled_rows_with_reason", {}),
    "ledger_quality_summary": ("ledger_check_counts", {}),
    "mrr_monthly_unrounded": ("unrounded_monthly_total", {}),
    "mrr_by_currency_usd_monthly": ("currency_mix_at_month_ends", {}),
    "mrr_by_price_native_monthly": ("native_price_balances_at_month_ends", {}),
    "mrr_by_product_monthly": ("product_mrr_at_month_ends", {}),
    "customer_mrr_top": ("largest_customers", {}),
    "fx_previous_day_rates": ("rates_of_the_day_before", {}),
    "fx_coverage_gaps": ("days_without_a_rate", {}),
    "mrr_by_interval_monthly": ("mrr_per_billing_interval", {}),
    "mrr_net_revenue_retention": ("cohort_net_revenue_retention", {}),
}


def report_params(as_of="2026-07-01", months: int = 24, target: str = "usd",
                  variant_months: int = 25) -> dict:
    """Template fields for a report run on ``as_of``."""
    as_of = as_date(as_of)
    return {
        "as_of": as_of.isoformat(),
        "first_month": add_months(as_of, -months - 1).isoformat(),
        "n_months": months + 1,
        "window_start": add_months(as_of, -months).isoformat(),
        "window_end": (as_of - dt.timedelta(days=1)).isoformat(),
        "variant_start": add_months(as_of, -variant_months).isoformat(),
        "target": target,
    }


def oracle_sql(file_name: str, **params) -> str:
    """The template ``file_name`` filled with report parameters (defaults overridable)."""
    fields = {**report_params(), **params}
    if "periods" in fields:
        fields["periods"] = fields["periods"].format(**fields)
    text = resources.files(__package__).joinpath(f"{file_name}.sql").read_text()
    return text.format(**fields)


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL with the default report parameters."""
    return {job: oracle_sql(file_name, **extra) for job, (file_name, extra) in ORACLES.items()}
