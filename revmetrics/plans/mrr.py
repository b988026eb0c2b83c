"""Total MRR reports: daily, weekly and monthly, in any reporting currency.

Semantics shared by every report here:

- A currency's balance at day D sums every ledger change dated (merchant
  wall clock) on or before D; repeated deliveries count each time.
- Day D converts with the FX row dated D + 1:
  ``round(balance / rate[currency] * rate[target])`` in whole minor units,
  halves away from zero; the rounded amounts are summed per day.
- The total is NULL when no currency has a balance yet or a currency with a
  balance (or the target) lacks a usable rate. Daily reports drop days
  without an FX row; weekly and monthly reports keep the period with NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.functions.calendar import Calendar
from revmetrics.functions.money import minor_to_decimal, round_half_away
from revmetrics.functions.rates import rate_of
from revmetrics.operators.balances import opened_balances
from revmetrics.operators.currency import period_rates
from revmetrics.operators.series import native_balances, period_changes, total_amounts

GRAIN_LABELS = {"day": "date", "week": "week_end", "month": "month_end"}


def report_calendar(grain: str, as_of, months: int) -> Calendar:
    """The report periods of a grain for a report run on ``as_of``."""
    if grain == "day":
        return Calendar.trailing_days(as_of, months)
    if grain == "week":
        return Calendar.trailing_weeks(as_of, months)
    if grain == "month":
        return Calendar.closed_month_ends(as_of, months)
    raise ValueError(f"unknown grain {grain!r}")


def mrr(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24, grain: str = "month",
        currency: str = "usd") -> DataFrame:
    """Total MRR per period end in ``currency``.

    ``grain="day"``: every day from the first of the month ``months`` before
    ``as_of`` to ``as_of - 1`` that has an FX row dated the next day.
    ``grain="week"``: Sundays in that window. ``grain="month"``: the
    ``months + 1`` closed month ends before ``as_of``.
    """
    calendar = report_calendar(grain, as_of, months)
    totals = total_amounts(ledger, fx, calendar, target=currency)
    if grain == "day":
        totals = totals.where("fx_present")
    return totals.select(
        F.col("period_end").alias(GRAIN_LABELS[grain]),
        minor_to_decimal(F.col("amount")).alias(f"total_mrr_in_{currency}"))


def mrr_monthly(ledger, fx, as_of, months=24, currency="usd") -> DataFrame:
    """Month-end total MRR for the last ``months + 1`` closed months; the flagship report."""
    return mrr(ledger, fx, as_of, months, "month", currency)


def mrr_daily(ledger, fx, as_of, months=24, currency="usd") -> DataFrame:
    """Daily total MRR over the trailing window, days with an FX row only."""
    return mrr(ledger, fx, as_of, months, "day", currency)


def mrr_weekly(ledger, fx, as_of, months=24, currency="usd") -> DataFrame:
    """Week-end (Sunday) total MRR for closed weeks in the trailing window."""
    return mrr(ledger, fx, as_of, months, "week", currency)


def mrr_monthly_unrounded(ledger, fx, as_of, months=24, currency="usd") -> DataFrame:
    """Month-end total summing unrounded converted amounts, as a double in major units.

    Compared with ``mrr_monthly`` it measures the effect of per-currency rounding.
    """
    calendar = report_calendar("month", as_of, months)
    totals = total_amounts(ledger, fx, calendar, target=currency, rounded=False)
    return totals.select(F.col("period_end").alias("month_end"),
                         (F.col("amount") / F.lit(100.0)).alias(f"total_mrr_in_{currency}"))


def mrr_monthly_change(ledger, fx, as_of, months=24, currency="usd") -> DataFrame:
    """Month-end total and its change from the previous month end."""
    calendar = report_calendar("month", as_of, months)
    totals = total_amounts(ledger, fx, calendar, target=currency)
    # The calendar has months + 1 rows, so an unpartitioned window is bounded.
    w = Window.orderBy("p")
    amount = minor_to_decimal(F.col("amount"))
    previous = F.lag(amount).over(w)
    return totals.select(
        F.col("period_end").alias("month_end"),
        amount.alias(f"total_mrr_in_{currency}"),
        (amount - previous).cast("decimal(22,2)").alias(f"change_in_{currency}"))


def mrr_by_currency(ledger: DataFrame, as_of, months: int = 24,
                    grain: str = "day") -> DataFrame:
    """Dense native balance per period end and ledger currency, before conversion.

    Every period has a row for every currency value found anywhere in the
    ledger; ``mrr`` is NULL before the currency's first change.
    """
    calendar = report_calendar(grain, as_of, months)
    changes = period_changes(ledger, calendar, [], clip_to_calendar=False)
    dense = opened_balances(changes, ["currency"], calendar.n)
    return dense.join(F.broadcast(calendar.frame(ledger.sparkSession)), "p").select(
        F.col("period_end").alias(GRAIN_LABELS[grain]), "currency", F.col("balance").cast("long").alias("mrr"))


def mrr_by_currency_in(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24,
                       currency: str = "usd") -> DataFrame:
    """Currency mix of the monthly total.

    One row per month end with an FX row and per currency with a balance:
    the native balance and its converted, rounded amount as the total adds it.
    """
    calendar = report_calendar("month", as_of, months)
    balances = native_balances(ledger, calendar, [])
    rates = period_rates(ledger.sparkSession, fx, calendar)
    joined = balances.join(F.broadcast(rates.where("fx_present")), "p")
    converted = round_half_away(F.col("balance").cast("double")
                                / rate_of(F.col("rates"), F.col("currency"))
                                * rate_of(F.col("rates"), currency))
    return joined.select(
        F.col("period_end").alias("month_end"), "currency",
        F.col("balance").cast("long").alias("mrr_native"),
        minor_to_decimal(converted).alias(f"mrr_in_{currency}"))


def mrr_by_reporting_currency(ledger: DataFrame, fx: DataFrame, as_of,
                              months: int = 24) -> DataFrame:
    """Month-end total reported in each ledger currency at once.

    A month's balances, one for each currency, are gathered into one row and valued
    there in every one of these currencies, so the ledger is read once. A reporting
    currency that lacks a usable rate, or a balance whose own rate is unusable,
    nulls the total.
    """
    calendar = report_calendar("month", as_of, months)
    changes = period_changes(ledger, calendar, [], clip_to_calendar=False)
    held = opened_balances(changes, ["currency"], calendar.n).groupBy("p").agg(
        F.collect_list(F.struct("currency", "balance")).alias("held"))
    rates = period_rates(ledger.sparkSession, fx, calendar)
    rows = held.join(F.broadcast(rates), "p").select(
        "period_end", "rates", F.explode("held.currency").alias("reporting_currency"),
        F.filter("held", lambda h: h["balance"].isNotNull()).alias("held"))
    target = rate_of(F.col("rates"), F.col("reporting_currency"))
    amount = F.aggregate("held", F.lit(0).cast("long"), lambda total, h: total + round_half_away(
        h["balance"].cast("double") / rate_of(F.col("rates"), h["currency"]) * target))
    return rows.select(F.col("period_end").alias("month_end"), "reporting_currency",
                       minor_to_decimal(F.when(F.size("held") > 0, amount)).alias("total_mrr"))
