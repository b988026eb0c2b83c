"""Currency conversion at daily rates.

Balances are converted with the rate map of one FX row per period. The
per-period rate table has one row per calendar period, so it is bounded by
the calendar (hundreds of rows) and broadcast; the FX table itself is cut to
the report's dates before parsing, and promises one row per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmetrics.functions.calendar import Calendar
from revmetrics.functions.money import round_half_away
from revmetrics.functions.rates import parse_rates, rate_of


def fx_window(fx: DataFrame, first: dt.date, last: dt.date,
              parser: Callable[[Column], Column] = parse_rates) -> DataFrame:
    """FX rows dated ``first .. last`` as ``(fx_date, rates)``; the filter reaches the scan."""
    return fx.where(F.col("date").between(F.lit(first), F.lit(last))).select(
        F.col("date").alias("fx_date"),
        parser(F.col("buy_currency_exchange_rates")).alias("rates"))


def period_rates(spark: SparkSession, fx: DataFrame, calendar: Calendar,
                 offset_days: int = 1,
                 parser: Callable[[Column], Column] = parse_rates) -> DataFrame:
    """Rates for each period: ``(p, period_end, fx_present, rates)``.

    Period ``p`` takes the FX row dated ``period_end + offset_days``; a period
    without such a row keeps ``fx_present = false`` and NULL rates.
    """
    cal = calendar.frame(spark)
    if calendar.n == 0:
        return cal.select("p", "period_end", F.lit(False).alias("fx_present"),
                          F.lit(None).cast("map<string,double>").alias("rates"))
    offset = dt.timedelta(days=offset_days)
    window = fx_window(fx, calendar.first_end + offset, calendar.last_end + offset, parser)
    # At most one FX row per date, so the broadcast side holds at most one
    # row per day of the report span.
    joined = cal.join(F.broadcast(window),
                      F.date_add(cal.period_end, offset_days) == window.fx_date, "left")
    return joined.select("p", "period_end",
                         F.col("fx_date").isNotNull().alias("fx_present"), "rates")


def period_rate_rows(rates: DataFrame, target: str = "usd") -> DataFrame:
    """Long form of ``period_rates``: ``(p, currency, rate, target_rate)``.

    One row per period and usable currency key, so conversion is a plain
    equi-join on ``(p, currency)`` instead of carrying a map on every row.
    Bounded by periods times the currencies of one FX row.
    """
    return rates.where("fx_present").select(
        "p", F.explode("rates").alias("currency", "rate"),
        rate_of(F.col("rates"), target).alias("target_rate"))


def convert_long(balances: DataFrame, rate_rows: DataFrame, rounded: bool = True,
                 balance: str = "balance") -> DataFrame:
    """Add ``converted`` using the long rate table of ``period_rate_rows`` (broadcast).

    NULL when the period has no FX row or the currency or target lacks a
    usable rate.
    """
    joined = balances.join(F.broadcast(rate_rows), ["p", "currency"], "left")
    value = F.col(balance).cast("double") / F.col("rate") * F.col("target_rate")
    return joined.withColumn("converted", round_half_away(value) if rounded else value) \
        .drop("rate", "target_rate")


def convert(balances: DataFrame, rates: DataFrame, target: str | Column = "usd",
            rounded: bool = True, balance: str = "balance",
            currency: str = "currency") -> DataFrame:
    """Add ``converted``: ``balance / rate[currency] * rate[target]``.

    Rounded to whole minor units (halves away from zero) when ``rounded``.
    NULL when either rate is missing or unusable. ``rates`` is the bounded
    per-period table of ``period_rates`` and is broadcast.
    """
    joined = balances.join(F.broadcast(rates), "p")
    target_rate = rate_of(F.col("rates"), target)
    value = (F.col(balance).cast("double") / rate_of(F.col("rates"), F.col(currency))
             * target_rate)
    return joined.withColumn("converted", round_half_away(value) if rounded else value)


def sum_converted(converted: DataFrame, group_cols: Sequence[str],
                  rounded: bool = True, currency: str = "currency") -> DataFrame:
    """Total of ``converted`` per group; NULL if any member could not be converted.

    Rounded amounts are whole minor units and add exactly as ``bigint``.
    Unrounded doubles are added in currency order so the result is the same
    on every run and partitioning.
    """
    missing = F.count_if(F.col("converted").isNull()).alias("n_unconverted")
    if rounded:
        total = F.sum("converted")
    else:
        ordered = F.array_sort(F.collect_list(F.struct(F.col(currency), F.col("converted"))))
        total = F.aggregate(ordered, F.lit(0.0), lambda acc, x: acc + x["converted"])
    agg = converted.groupBy(*group_cols).agg(total.alias("amount"), missing)
    return agg.select(*group_cols, F.when(F.col("n_unconverted") == 0, F.col("amount"))
                      .alias("amount"))
