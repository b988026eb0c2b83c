"""The opening-balance variant of the MRR report.

It differs from the main reports on purpose, and both are kept:

- the window runs from the first of the month ``months`` (25) before
  ``as_of`` through ``as_of`` itself, and earlier history enters as one
  opening balance per currency;
- day D converts with the FX row dated D - 1 and by division only
  (``balance / rate``); USD passes through, a missing FX row counts a
  non-USD balance as 0 and a missing currency key gives NULL;
- amounts are summed unrounded and rounded only for display;
- each calendar month reports its latest window day, the open month included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.functions.calendar import Calendar, add_months, as_date
from revmetrics.functions.money import format_amount, format_date, minor_to_decimal, round_half_away
from revmetrics.functions.rates import lenient_rates, rate_of
from revmetrics.operators.balances import opened_balances
from revmetrics.operators.currency import period_rates
from revmetrics.operators.series import period_changes


def variant_calendar(as_of, months: int = 25) -> Calendar:
    """Every day from the first of the month ``months`` before ``as_of`` through ``as_of``."""
    as_of = as_date(as_of)
    return Calendar.days(add_months(as_of, -months), as_of)


def opening_balance(ledger: DataFrame, cutoff) -> DataFrame:
    """Balance per ledger currency carried in from rows strictly before ``cutoff``.

    ``cutoff`` is a merchant wall-clock time; every currency of the ledger has
    a row, 0 when it has no earlier rows. One pass, partially aggregated.
    """
    if isinstance(cutoff, str):
        cutoff = dt.datetime.fromisoformat(cutoff)
    elif isinstance(cutoff, dt.date) and not isinstance(cutoff, dt.datetime):
        cutoff = dt.datetime.combine(cutoff, dt.time())
    before = F.col("local_event_timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    return ledger.groupBy("currency").agg(
        F.coalesce(F.sum(F.when(before, F.col("mrr_change"))), F.lit(0)).cast("long")
        .alias("opening_mrr"))


def zero_filled_balances(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """``(currency, p, balance)`` for every period and ledger currency; 0 before any row.

    The balance at period p is the opening balance (all rows before the
    calendar) plus the changes up to p, which is every change up to p.
    """
    changes = period_changes(ledger, calendar, [], clip_to_calendar=False)
    return opened_balances(changes, ["currency"], calendar.n).fillna(0, ["balance"])


def zero_filled_balance(ledger: DataFrame, as_of, months: int = 25) -> DataFrame:
    """Dense daily balance per ledger currency over the variant window, never NULL."""
    calendar = variant_calendar(as_of, months)
    cal = calendar.frame(ledger.sparkSession, "date")
    return zero_filled_balances(ledger, calendar).join(F.broadcast(cal), "p").select(
        "date", "currency", F.col("balance").cast("long").alias("mrr"))


def windowed_daily(ledger: DataFrame, fx: DataFrame, as_of, months: int = 25,
                   currency: str = "usd") -> DataFrame:
    """Daily unrounded total in target minor units under the variant's rules.

    ``(date, total_mrr_usd_minor)``; NULL only when no balance converts.
    """
    spark = ledger.sparkSession
    calendar = variant_calendar(as_of, months)
    balances = zero_filled_balances(ledger, calendar)
    rates = period_rates(spark, fx, calendar, offset_days=-1, parser=lenient_rates)
    joined = balances.join(F.broadcast(rates), "p")
    value = (F.when(F.col("currency") == currency, F.col("balance").cast("double"))
             .when(~F.col("fx_present"), F.lit(0.0))
             .otherwise(F.try_divide(F.col("balance").cast("double"),
                                     rate_of(F.col("rates"), F.col("currency")))))
    values = joined.select("p", "currency", value.alias("v"))
    ordered = F.array_sort(F.collect_list(F.struct("currency", "v")))
    totals = values.where(F.col("v").isNotNull()).groupBy("p").agg(
        F.aggregate(ordered, F.lit(0.0), lambda acc, x: acc + x["v"]).alias("total"))
    cal = calendar.frame(spark, "date")
    # Both sides hold at most one row per day of the window.
    return cal.join(F.broadcast(totals), "p", "left").select(
        "date", F.col("total").alias(f"total_mrr_{currency}_minor"))


def period_close(daily: DataFrame, value_col: str, date_col: str = "date") -> DataFrame:
    """Closing value of each calendar month: its latest day present and that day's value."""
    return daily.groupBy(F.last_day(F.col(date_col)).alias("month_end")).agg(
        F.max(date_col).alias("last_date"),
        F.max_by(F.col(value_col), F.col(date_col)).alias(value_col))


def mrr_period_close(ledger, fx, as_of, months=25, currency="usd") -> DataFrame:
    """Month closes of the variant's daily series, the open month included."""
    daily = windowed_daily(ledger, fx, as_of, months, currency)
    return period_close(daily, f"total_mrr_{currency}_minor")


def mrr_windowed_monthly(ledger, fx, as_of, months=25, currency="usd") -> DataFrame:
    """The variant's monthly report as text: month end and a two-decimal amount."""
    value = f"total_mrr_{currency}_minor"
    closes = mrr_period_close(ledger, fx, as_of, months, currency)
    amount = minor_to_decimal(round_half_away(F.col(value)))
    return closes.select(format_date(F.col("month_end")).alias("month_end"),
                         format_amount(amount, null_as=None).alias(f"total_mrr_in_{currency}"))


def previous_day_rates(ledger: DataFrame, fx: DataFrame, as_of, months: int = 25) -> DataFrame:
    """For each window day and ledger currency, the rate from the FX row of the day before.

    ``(date, currency, fx_row_present, rate_per_usd)``; the rate is NULL when
    the row or the key is missing or the value is not numeric.
    """
    spark = ledger.sparkSession
    calendar = variant_calendar(as_of, months)
    currencies = ledger.select("currency").distinct()
    grid = currencies.select("currency", F.explode(F.sequence(
        F.lit(0), F.lit(max(calendar.n - 1, 0)))).alias("p")).where(F.col("p") < calendar.n)
    rates = period_rates(spark, fx, calendar, offset_days=-1, parser=lenient_rates)
    return grid.join(F.broadcast(rates), "p").select(
        F.col("period_end").alias("date"), "currency",
        F.col("fx_present").alias("fx_row_present"),
        rate_of(F.col("rates"), F.col("currency")).alias("rate_per_usd"))
