"""Exchange-rate jobs: typed rate maps, exploded daily rates and coverage checks.

The FX table holds one row per calendar day (never more), so everything
here is bounded by the number of days covered, not by the ledger's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.functions.calendar import as_date
from revmetrics.functions.rates import numeric_rates, usable_rate


def fx_rate_maps(fx: DataFrame) -> DataFrame:
    """``(date, rates)``: every key whose value is a number or numeric string, as a double."""
    return fx.select("date", numeric_rates(F.col("buy_currency_exchange_rates")).alias("rates"))


def fx_rates_daily(fx: DataFrame) -> DataFrame:
    """One row per FX row and numeric key: ``(date, currency, rate_per_usd)``."""
    return fx_rate_maps(fx).select(
        "date", F.explode("rates").alias("currency", "rate_per_usd"))


def fx_coverage_gaps(ledger: DataFrame, fx: DataFrame, as_of) -> DataFrame:
    """Days without an FX row, and FX days lacking a usable rate for a needed currency.

    Range: the earliest FX date through ``as_of``. Needed currencies are the
    ledger's currency values plus ``usd``. Returns ``(date, currency, issue)``
    with ``issue`` ``missing_day`` (currency NULL) or ``missing_rate``.
    """
    as_of = as_date(as_of)
    fx = fx.where(F.col("date") <= F.lit(as_of))
    spark = fx.sparkSession
    first = fx.agg(F.min("date")).first()[0]
    if first is None:
        return spark.createDataFrame([], "date date, currency string, issue string")
    n_days = (as_of - first).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    fx_days = fx.select("date")
    # Both sides are bounded by the number of days in the range.
    missing_days = days.join(fx_days, "date", "left_anti").select(
        "date", F.lit(None).cast("string").alias("currency"), F.lit("missing_day").alias("issue"))
    needed = ledger.select("currency").union(spark.createDataFrame([("usd",)], "currency string")) \
        .distinct()
    usable = fx_rate_maps(fx).select(
        "date", F.explode(F.map_filter("rates", lambda _k, v: usable_rate(v)))
        .alias("currency", "rate")).select("date", "currency")
    pairs = needed.select("currency", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1)))
                          .alias("d")).select(
        "currency", F.date_add(F.lit(first), F.col("d")).alias("date"))
    missing_rates = (pairs.join(fx_days, "date", "left_semi")
                     .join(usable, ["date", "currency"], "left_anti")
                     .select("date", "currency", F.lit("missing_rate").alias("issue")))
    return missing_days.unionByName(missing_rates)


def fx_rates_filled(ledger: DataFrame, fx: DataFrame, as_of) -> DataFrame:
    """A rate for every day and needed currency, carried forward over gaps.

    Days run from the earliest FX date through ``as_of``; needed are the ledger's
    currency values plus ``usd``. Returns (date, currency, rate_per_usd, rate_date,
    days_carried): the rate of the latest day up to ``date`` whose FX row has a
    usable one, NULL before the first. No rate comes from a later day. One window
    for each currency, over one row a day.
    """
    as_of = as_date(as_of)
    fx = fx.where(F.col("date") <= F.lit(as_of))
    needed = ledger.select("currency").union(fx.sparkSession.createDataFrame([("usd",)], "currency string")).distinct()
    first = fx.agg(F.min("date")).first()[0]
    day = F.explode(F.sequence(F.lit(first or as_of), F.lit(as_of))).alias("date")
    grid = needed.select("currency", day).where(F.lit(first is not None)).join(fx_rate_maps(fx), "date", "left")
    rate = F.try_element_at("rates", F.col("currency"))
    seen = F.last(F.when(usable_rate(rate), F.struct(F.col("date").alias("day"), rate.alias("rate"))), ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("date"))
    return grid.withColumn("seen", seen).select(
        "date", "currency", F.col("seen.rate").alias("rate_per_usd"), F.col("seen.day").alias("rate_date"),
        F.datediff("date", "seen.day").alias("days_carried"))


def as_fx_table(filled: DataFrame) -> DataFrame:
    """Filled rates in the form of the raw FX table: one row a day with a JSON object of rates."""
    known = filled.where("rate_per_usd is not null")
    return known.groupBy("date").agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct("currency", "rate_per_usd"))))).alias("buy_currency_exchange_rates"))
