"""Job entry points: each report as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the billing tables as
``<name>.parquet``. Report parameters default to the pinned close date
below; pass ``as_of`` and ``months`` for any other run. Jobs whose
definition includes storing their result write it under ``output`` (or a
fresh folder of the session's work folder) and return the stored table.

Run from the command line (default job: ``mrr_monthly``)::

    spark-submit -m revmetrics.jobs mrr_monthly --tables /data/billing \\
        --as-of 2026-07-01 --months 24 --output /data/reports/mrr_monthly
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from revmetrics.plans import adhoc, bridge, by_series, churn, close, cohorts, definitions, forecast, fx as fx_plans
from revmetrics.plans import ledger as ledger_plans
from revmetrics.plans import mrr as mrr_plans, reports, vintages, windowed
from revmetrics.operators.catalog import price_labels
from revmetrics.operators.ordering import write_in_order
from revmetrics.plans.fx_load import load_fx_rates, read_fx_rates
from revmetrics.operators.reconcile import diff
from revmetrics.session import build_session, fresh_dir
from revmetrics.sources.ingest import ingest_ledger, read_curated_ledger
from revmetrics.sources.results import read_reports, write_report_json, write_table
from revmetrics.sources.tables import BillingTables, read_prices, read_products, table_path
from revmetrics.streaming import ledger_stream

# Close date the bundled report definitions are pinned to.
DEFAULT_AS_OF = "2026-07-01"
DEFAULT_MONTHS = 24
VARIANT_MONTHS = 25


def _tables(spark: SparkSession, tables_dir: str) -> BillingTables:
    return BillingTables(spark, tables_dir)


def stored(spark: SparkSession, df: DataFrame, name: str, output: str | None = None,
           partition_by=()) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as stored."""
    path = output or fresh_dir(spark, name)
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


# ----- total MRR ------------------------------------------------------------

def mrr_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, output=None, currency="usd"):
    """Month-end total MRR in USD for the last ``months + 1`` closed month ends, stored."""
    t = _tables(spark, tables_dir)
    return stored(spark, mrr_plans.mrr_monthly(t.ledger, t.fx, as_of, months, currency),
                  "mrr_monthly", output)


def mrr_daily(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, output=None, currency="usd"):
    """Daily total MRR in USD over the trailing window, stored."""
    t = _tables(spark, tables_dir)
    return stored(spark, mrr_plans.mrr_daily(t.ledger, t.fx, as_of, months, currency), "mrr_daily", output)


def mrr_weekly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, currency="usd"):
    t = _tables(spark, tables_dir)
    return mrr_plans.mrr_weekly(t.ledger, t.fx, as_of, months, currency)


def mrr_monthly_eur(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return mrr_plans.mrr_monthly(t.ledger, t.fx, as_of, months, currency="eur")


def mrr_monthly_unrounded(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return mrr_plans.mrr_monthly_unrounded(t.ledger, t.fx, as_of, months)


def mrr_monthly_change(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return mrr_plans.mrr_monthly_change(t.ledger, t.fx, as_of, months)


def mrr_monthly_by_reporting_currency(spark, tables_dir, as_of=DEFAULT_AS_OF,
                                      months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return mrr_plans.mrr_by_reporting_currency(t.ledger, t.fx, as_of, months)


def mrr_by_currency_daily(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return mrr_plans.mrr_by_currency(t.ledger, as_of, months, "day")


def mrr_by_currency_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return mrr_plans.mrr_by_currency(t.ledger, as_of, months, "month")


def mrr_by_currency_usd_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return mrr_plans.mrr_by_currency_in(t.ledger, t.fx, as_of, months)


# ----- series -----------------------------------------------------------------

def mrr_by_price_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS,
                         output=None, currency="usd"):
    """Labelled month-end MRR per product and price, stored."""
    t = _tables(spark, tables_dir)
    df = by_series.mrr_by_price(t.ledger, t.fx, t.products, t.prices, as_of, months, "month", currency)
    return stored(spark, df, "mrr_by_price_monthly", output)


def mrr_by_price_ordered(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, output=None):
    """The complete by-price report, stored in report order with each row's place."""
    t = _tables(spark, tables_dir)
    df = by_series.mrr_by_price(t.ledger, t.fx, t.products, t.prices, as_of, months, "month")
    path = output or fresh_dir(spark, "mrr_by_price_ordered")
    write_in_order(df, reports.report_order(), path)
    return spark.read.parquet(path)


def mrr_by_price_pivoted(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    """The by-price report as a grid: one row per price series, one column per month end."""
    t = _tables(spark, tables_dir)
    df = by_series.mrr_by_price(t.ledger, t.fx, t.products, t.prices, as_of, months, "month")
    ends = mrr_plans.report_calendar("month", as_of, months).end_dates()
    return reports.pivot_report(df, "month_end", "total_mrr_in_usd", [*by_series.PRICE_KEYS, *by_series.PRICE_LABELS],
                                [end.isoformat() for end in reversed(ends)])


def mrr_by_price_daily(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, currency="usd"):
    t = _tables(spark, tables_dir)
    return by_series.mrr_by_price(t.ledger, t.fx, t.products, t.prices, as_of, months, "day", currency)


def mrr_by_price_weekly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, currency="usd"):
    t = _tables(spark, tables_dir)
    return by_series.mrr_by_price(t.ledger, t.fx, t.products, t.prices, as_of, months, "week", currency)


def mrr_by_price_monthly_eur(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return by_series.mrr_by_price(t.ledger, t.fx, t.products, t.prices, as_of, months, "month",
                                  currency="eur")


def mrr_by_product_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return by_series.mrr_by_product(t.ledger, t.fx, t.products, as_of, months)


def mrr_top_prices_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return by_series.mrr_top_prices(t.ledger, t.fx, t.products, t.prices, as_of, months) \
        .drop("series_rank")


def mrr_by_price_gap_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return by_series.mrr_by_price_gap(t.ledger, t.fx, t.products, t.prices, as_of, months)


def price_mrr_quantiles_approx(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return by_series.price_mrr_quantiles(t.ledger, t.fx, t.products, t.prices, as_of, months)


def customer_mrr_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return by_series.customer_mrr(t.ledger, t.fx, as_of, months)


def customer_mrr_top(spark, tables_dir, as_of=DEFAULT_AS_OF, n=100):
    t = _tables(spark, tables_dir)
    return by_series.top_customers(t.ledger, t.fx, as_of, n)


def active_subscription_items_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF,
                                      months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return by_series.active_items(t.ledger, as_of, months)


def active_customers_monthly_approx(spark, tables_dir, as_of=DEFAULT_AS_OF,
                                    months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return by_series.active_customers_approx(t.ledger, as_of, months)


def mrr_by_price_monthly_top_movers(spark, tables_dir, as_of=DEFAULT_AS_OF,
                                    months=DEFAULT_MONTHS, n=10):
    """Labelled prices with the largest MRR change between the two newest month ends."""
    t = _tables(spark, tables_dir)
    return by_series.mrr_top_price_movers(t.ledger, t.fx, t.products, t.prices, as_of, months, n)


def mrr_by_interval_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    """Month-end MRR per billing interval of the price; unknown prices as ``unknown``."""
    t = _tables(spark, tables_dir)
    return by_series.mrr_by_interval(t.ledger, t.fx, t.prices, as_of, months)


def mrr_net_revenue_retention(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    """Net revenue retention of each monthly customer cohort at every later month end."""
    t = _tables(spark, tables_dir)
    return cohorts.net_revenue_retention(t.ledger, t.fx, as_of, months)


def customer_churn_scores(spark, tables_dir, as_of=DEFAULT_AS_OF, output=None):
    """Each paying customer's probability of having left six months after ``as_of``.

    Stores under ``output``: ``model``, the trained model, and ``quality``, how it did
    on past customers that it had not seen.
    """
    folder = output or fresh_dir(spark, "churn")
    states = stored(spark, churn.customer_states(_tables(spark, tables_dir).ledger, as_of), "", f"{folder}/states")
    write_table(churn.churn_quality(states, as_of), f"{folder}/quality")
    model = churn.train_churn(states)
    if model:
        model.write().overwrite().save(f"{folder}/model")
    return churn.churn_probability(model, churn.score_date(states, as_of)).select("customer_id", "churn_probability")


def mrr_bridge_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    """Why the total changed each month: customers new, returned, growing, shrinking and lost, and rates."""
    t = _tables(spark, tables_dir)
    return bridge.mrr_bridge(t.ledger, t.fx, as_of, months)


def mrr_definition_search(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, expected=None):
    """Compare every definition of MRR with a stored month-end report (default: this library's own)."""
    t = _tables(spark, tables_dir)
    report = spark.read.parquet(expected) if expected else mrr_monthly(spark, tables_dir, as_of, months)
    return definitions.definition_search(t.ledger, t.fx, report, as_of, months)


def mrr_forecast(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, horizon=6):
    t = _tables(spark, tables_dir)
    return forecast.mrr_forecast(t.ledger, t.fx, as_of, months, horizon)


# ----- vintages ---------------------------------------------------------------

def mrr_monthly_as_loaded(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return vintages.mrr_monthly_as_loaded(t.ledger, t.fx, as_of, months)


def late_rows_restatement(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    t = _tables(spark, tables_dir)
    return vintages.late_rows_restatement(t.ledger, t.fx, as_of, months)


# ----- opening-balance variant ------------------------------------------------

def opening_balance(spark, tables_dir, as_of=DEFAULT_AS_OF, months=VARIANT_MONTHS):
    t = _tables(spark, tables_dir)
    cutoff = windowed.variant_calendar(as_of, months).first_end
    return windowed.opening_balance(t.ledger, cutoff)


def zero_filled_balance(spark, tables_dir, as_of=DEFAULT_AS_OF, months=VARIANT_MONTHS):
    t = _tables(spark, tables_dir)
    return windowed.zero_filled_balance(t.ledger, as_of, months)


def mrr_windowed_daily(spark, tables_dir, as_of=DEFAULT_AS_OF, months=VARIANT_MONTHS):
    t = _tables(spark, tables_dir)
    return windowed.windowed_daily(t.ledger, t.fx, as_of, months)


def mrr_period_close(spark, tables_dir, as_of=DEFAULT_AS_OF, months=VARIANT_MONTHS):
    t = _tables(spark, tables_dir)
    return windowed.mrr_period_close(t.ledger, t.fx, as_of, months)


def mrr_windowed_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=VARIANT_MONTHS):
    t = _tables(spark, tables_dir)
    return windowed.mrr_windowed_monthly(t.ledger, t.fx, as_of, months)


def fx_previous_day_rates(spark, tables_dir, as_of=DEFAULT_AS_OF, months=VARIANT_MONTHS):
    t = _tables(spark, tables_dir)
    return windowed.previous_day_rates(t.ledger, t.fx, as_of, months)


# ----- ledger -----------------------------------------------------------------

def daily_changes(spark, tables_dir):
    return ledger_plans.daily_changes(_tables(spark, tables_dir).ledger)


def daily_changes_by_price(spark, tables_dir):
    return ledger_plans.daily_changes(
        _tables(spark, tables_dir).ledger, ("currency", "product_id", "price_id"),
        with_counts=False)


def daily_changes_in_zone(spark, tables_dir, zone="Asia/Tokyo"):
    return ledger_plans.daily_changes_in_zone(_tables(spark, tables_dir).ledger, zone)


def running_balance(spark, tables_dir):
    return ledger_plans.running_balance_by_day(_tables(spark, tables_dir).ledger)


def ledger_segments(spark, tables_dir):
    return ledger_plans.ledger_segments(_tables(spark, tables_dir).ledger)


def mrr_by_price_native_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return ledger_plans.price_series_native(_tables(spark, tables_dir).ledger, as_of, months)


def mrr_movements_monthly(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS):
    return ledger_plans.mrr_movements(_tables(spark, tables_dir).ledger, as_of, months)


def ledger_repeated_ids(spark, tables_dir):
    return ledger_plans.repeated_ids(_tables(spark, tables_dir).ledger)


def ledger_quality_summary(spark, tables_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, tables_dir)
    return ledger_plans.ledger_quality(t.ledger, t.products, t.prices, as_of)


def unlabelled_ledger_rows(spark, tables_dir, output=None):
    """Quarantine the ledger rows the by-price reports cannot label, stored."""
    t = _tables(spark, tables_dir)
    return stored(spark, ledger_plans.unlabelled_rows(t.ledger, t.products, t.prices),
                  "unlabelled_ledger_rows", output)


def subscription_item_balances(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return ledger_plans.item_balances(_tables(spark, tables_dir).ledger, as_of)


def subscription_item_mrr_history(spark, tables_dir):
    return ledger_plans.item_history(_tables(spark, tables_dir).ledger)


def price_catalog_labels(spark, tables_dir):
    products = read_products(spark, table_path(tables_dir, "products"))
    prices = read_prices(spark, table_path(tables_dir, "prices"))
    return price_labels(products, prices).select(
        "price_id", "product_id", "product_name", "price_nickname")


def month_end_close(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, folder=None):
    """Audit the last closed month and publish its reports; ``folder`` keeps them from run to run."""
    return close.close_month(_tables(spark, tables_dir), folder or fresh_dir(spark, "month-end"), as_of, months)


# ----- exchange rates ---------------------------------------------------------

def fx_rates_daily(spark, tables_dir):
    return fx_plans.fx_rates_daily(_tables(spark, tables_dir).fx)


def fx_coverage_gaps(spark, tables_dir, as_of=DEFAULT_AS_OF):
    t = _tables(spark, tables_dir)
    return fx_plans.fx_coverage_gaps(t.ledger, t.fx, as_of)


def fx_rates_filled(spark, tables_dir, as_of=DEFAULT_AS_OF, output=None):
    """Rates for every day and ledger currency, gaps filled from earlier days.

    Stores them twice under ``output``: ``fx_rates_filled`` with each rate's age,
    which is returned, and ``exchange_rates_from_usd.parquet`` in the form of the
    raw table, for revenue reports to use in its place.
    """
    t = _tables(spark, tables_dir)
    folder = output or fresh_dir(spark, "fx_rates_filled")
    filled = stored(spark, fx_plans.fx_rates_filled(t.ledger, t.fx, as_of), "", f"{folder}/fx_rates_filled")
    write_table(fx_plans.as_fx_table(filled), table_path(folder, "exchange_rates_from_usd"))
    return filled


def fx_load(spark, tables_dir, table=None):
    """Upsert the parsed FX rows into a rates table keyed by date and return it."""
    table = table or fresh_dir(spark, "fx_rates")
    load_fx_rates(_tables(spark, tables_dir).fx, table)
    return read_fx_rates(spark, table)


# ----- reports ----------------------------------------------------------------

def mrr_report_json(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS, output=None):
    """The monthly report as one JSON document, written and returned."""
    t = _tables(spark, tables_dir)
    report = reports.mrr_report(t.ledger, t.fx, as_of, months)
    path = output or fresh_dir(spark, "mrr_report_json")
    write_report_json(report, path)
    return report


def mrr_by_price_report_json(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS,
                             output=None):
    """The top-five by-price report as one JSON document, written and returned."""
    t = _tables(spark, tables_dir)
    report = reports.mrr_by_price_report(t.ledger, t.fx, t.products, t.prices, as_of, months)
    path = output or fresh_dir(spark, "mrr_by_price_report_json")
    write_report_json(report, path)
    return report


def report_json_flatten(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS,
                        folder=None):
    """Store both report documents in one folder and read them back flat."""
    folder = folder or fresh_dir(spark, "reports")
    mrr_report_json(spark, tables_dir, as_of, months, output=f"{folder}/mrr")
    mrr_by_price_report_json(spark, tables_dir, as_of, months, output=f"{folder}/mrr_by_price")
    return read_reports(spark, f"{folder}/*")


def mrr_result_csv_export(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS,
                          output=None):
    t = _tables(spark, tables_dir)
    return reports.mrr_csv_export(t.ledger, t.fx, as_of, output or fresh_dir(spark, "mrr_csv"),
                                  months)


def adhoc_sql(spark, tables_dir, sql=None, args=None):
    """Run SQL over the billing tables; by default net MRR change and rows per currency."""
    sql = sql or ("SELECT currency, COUNT(*) AS n_rows, SUM(mrr_change) AS net_mrr_change "
                  "FROM subscription_item_change_events GROUP BY currency")
    return adhoc.run_sql(_tables(spark, tables_dir), sql, args)


# ----- stored reports and landed files ------------------------------------------

def report_differences(spark, tables_dir, expected, keys="month_end"):
    """Every difference between two stored reports: the table ``tables_dir`` and the ``expected`` one.

    ``keys`` names the columns that rows are matched on, joined by commas.
    """
    return diff(spark.read.parquet(tables_dir), spark.read.parquet(expected), keys.split(","))


def landed_ledger(spark, tables_dir, checkpoint, output):
    """Add the ledger files that have landed in ``tables_dir`` since the last run to a table."""
    ingest_ledger(spark, tables_dir, output, checkpoint)
    return read_curated_ledger(spark, output)


def landed_events_once(spark, tables_dir, checkpoint, output):
    """The same, with repeated deliveries of an event left out."""
    ledger_stream.stream_events_once(spark, tables_dir, output, checkpoint)
    return ledger_stream.read_events_once(spark, output)


def landed_daily_changes(spark, tables_dir, checkpoint, output):
    """Bring a table of net changes per local day and currency up to date with the landed files."""
    ledger_stream.stream_daily_changes(spark, tables_dir, output, checkpoint)
    return ledger_stream.read_daily_changes_table(spark, output)


JOBS = {name: fn for name, fn in globals().items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == __name__
        and name not in {"stored", "main"}}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Run one revenue job and store its result.")
    parser.add_argument("job", nargs="?", default="mrr_monthly", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs, or what the job reads instead")
    parser.add_argument("--output", required=True, help="where to store the result table")
    parser.add_argument("--as-of", help="report date")
    parser.add_argument("--months", type=int, help="months to report")
    parser.add_argument("--currency", help="reporting currency, such as eur")
    parser.add_argument("--sql", help="statement for adhoc_sql")
    parser.add_argument("--expected", help="stored report to compare with")
    parser.add_argument("--keys", help="key columns for report_differences, joined by commas")
    parser.add_argument("--checkpoint", help="progress of the jobs on landed files")
    args = vars(parser.parse_args(argv))
    job, tables, output = args.pop("job"), args.pop("tables"), args.pop("output")
    options = {name: value for name, value in args.items() if value is not None}
    fn = JOBS[job]
    known = inspect.signature(fn).parameters
    if unknown := sorted(options.keys() - known.keys()):
        parser.error(f"{job} has no option --{unknown[0].replace('_', '-')}")
    if missing := [name for name, p in known.items() if p.default is p.empty and name not in {*options, "spark", "tables_dir", "output"}]:
        parser.error(f"{job} needs --{missing[0]}")
    spark = build_session(f"revmetrics-{job}")
    if "output" in known:
        fn(spark, tables, output=output, **options)
    else:
        write_table(fn(spark, tables, **options), output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
