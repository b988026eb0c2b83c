"""Which definition of MRR reproduces an expected report?

When two teams' revenue numbers differ, the reason is mostly one of a few choices:
the day of the exchange rate, the clock that dates an event, repeated deliveries,
and where amounts are rounded. Every combination is computed from one pass over
the ledger and compared with the expected month ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.functions.money import minor_to_decimal, round_half_away
from revmetrics.functions.time import local_day, utc_day, utc_midnight
from revmetrics.operators.balances import dense_balances
from revmetrics.operators.currency import period_rate_rows, period_rates
from revmetrics.plans.mrr import report_calendar

FX_OFFSETS = [-1, 0, 1]
EVENT_DAYS = ["local", "utc"]
REPEATS = ["counted", "once"]
ROUNDINGS = ["each", "total"]
CHOICES = ["fx_offset", "event_day", "repeats", "rounding"]


def candidate_amounts(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24, currency: str = "usd") -> DataFrame:
    """Month-end totals by every definition: the four choices, p, and amount in minor units.

    ``fx_offset``: month end E takes the FX row dated E plus that many days.
    ``event_day``: ``local``, the merchant's date, or ``utc``. ``repeats``: every
    delivery ``counted``, or each id ``once``. ``rounding``: ``each`` currency's
    amount, or the ``total``. The deliveries of one id are taken to be equal. A period
    without an amount has no row or NULL.
    """
    calendar = report_calendar("month", as_of, months)
    after = F.lit(calendar.last_end + dt.timedelta(days=1))
    rows = ledger.where((F.col("local_event_timestamp") < after.cast("timestamp_ntz"))
                        | (F.col("event_timestamp") < utc_midnight(after)))
    events = rows.groupBy("id", "currency", "mrr_change", calendar.index_of(local_day(F.col("local_event_timestamp"))).alias("local"),
                          calendar.index_of(utc_day(F.col("event_timestamp"))).alias("utc")).count()
    change = {"counted": F.col("mrr_change") * F.col("count"), "once": F.col("mrr_change")}
    entries = events.select("currency", F.inline(F.array(*[
        F.struct(F.lit(day).alias("event_day"), F.lit(repeats).alias("repeats"), F.col(day).alias("p"), change[repeats].alias("change"))
        for day in EVENT_DAYS for repeats in REPEATS])))
    keys = ["event_day", "repeats", "currency"]
    balances = dense_balances(entries.groupBy(*keys, "p").agg(F.sum("change").alias("change")), keys, calendar.n)

    # at most three FX rows for each month end
    rates = [period_rate_rows(period_rates(ledger.sparkSession, fx, calendar, offset), currency).withColumn("fx_offset", F.lit(offset))
             for offset in FX_OFFSETS]
    rates = rates[0].unionByName(rates[1]).unionByName(rates[2])
    valued = balances.select("*", F.explode(F.array(*map(F.lit, FX_OFFSETS))).alias("fx_offset")).join(
        F.broadcast(rates), ["fx_offset", "p", "currency"], "left").withColumn(
        "value", F.col("balance").cast("double") / F.col("rate") * F.col("target_rate"))
    # added in the order of currencies, so that the last bits of a sum are always the same
    in_order = F.array_sort(F.collect_list(F.struct("currency", "value")))
    total = round_half_away(F.aggregate(in_order, F.lit(0.0), lambda acc, x: acc + x["value"]))
    sums = valued.groupBy("fx_offset", "event_day", "repeats", "p").agg(
        F.sum(round_half_away(F.col("value"))).alias("each"), total.alias("total"), F.count_if(F.col("value").isNull()).alias("missing"))
    return sums.select("fx_offset", "event_day", "repeats", "p", F.explode(F.create_map(*[
        part for rounding in ROUNDINGS for part in (F.lit(rounding), F.when(F.col("missing") == 0, F.col(rounding)))])).alias(
        "rounding", "amount"))


def definition_search(ledger: DataFrame, fx: DataFrame, expected: DataFrame, as_of, months: int = 24,
                      currency: str = "usd") -> DataFrame:
    """Compare every definition with an expected month-end report.

    ``expected`` has ``month_end`` and ``total_mrr_in_<currency>``. Returns one row
    per definition: n_equal (month ends with the expected amount; NULL equals NULL),
    largest_gap (greatest absolute difference, NULL if no month has both amounts) and
    matches (all month ends are equal). A month end missing from ``expected`` counts as NULL.
    """
    calendar = report_calendar("month", as_of, months)
    grid = calendar.frame(ledger.sparkSession, "month_end").select("p", "month_end", F.inline(F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in zip(CHOICES, choice, strict=True)])
        for choice in ((o, d, r, k) for o in FX_OFFSETS for d in EVENT_DAYS for r in REPEATS for k in ROUNDINGS)])))
    found = candidate_amounts(ledger, fx, as_of, months, currency)
    wanted = expected.select("month_end", F.col(f"total_mrr_in_{currency}").alias("wanted"))
    amount = minor_to_decimal(F.col("amount"))
    compared = grid.join(found, [*CHOICES, "p"], "left").join(wanted, "month_end", "left")
    n_equal = F.count_if(amount.eqNullSafe(F.col("wanted")))
    return compared.groupBy(*CHOICES).agg(
        n_equal.alias("n_equal"), F.max(F.abs(amount - F.col("wanted"))).cast("decimal(22,2)").alias("largest_gap"),
        (n_equal == F.count("*")).alias("matches"))
