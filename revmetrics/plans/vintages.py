"""Report vintages: what a month-end total looked like when it was first reported.

Rows land late, so a closed month keeps changing. These jobs rebuild past
reports from ``loaded_at`` without rescanning the ledger once per vintage:
each row gets a second period index (the first vintage that saw it), and the
balances become a two-dimensional running sum over small aggregated cells.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.functions.money import minor_to_decimal
from revmetrics.functions.time import local_day, utc_day
from revmetrics.operators.balances import bucket_changes, dense_balances
from revmetrics.operators.currency import convert, convert_long, period_rate_rows, period_rates, sum_converted
from revmetrics.operators.series import ledger_until
from revmetrics.plans.mrr import report_calendar


def mrr_monthly_as_loaded(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24,
                          currency: str = "usd") -> DataFrame:
    """Month-end totals as reported on each first-of-month cutoff, from rows landed by then.

    Cutoffs are the day after each month end but the first (``months`` of
    them, the last being the first of ``as_of``'s month), each at 00:00 UTC.
    For cutoff L, every month end before L is computed as ``mrr_monthly``
    but from rows with ``loaded_at`` before L.
    """
    calendar = report_calendar("month", as_of, months)
    n = calendar.n
    spark = ledger.sparkSession
    rows = ledger_until(ledger, calendar)
    event_p = calendar.index_of(local_day(F.col("local_event_timestamp")))
    # Vintage k (cutoff = end of period k + 1 day) sees rows landed on a UTC
    # day up to the end of period k.
    load_k = F.greatest(calendar.index_of(utc_day(F.col("loaded_at"))), F.lit(1))
    cells = rows.groupBy("currency", event_p.alias("p"), load_k.alias("k")).agg(
        F.sum("mrr_change").alias("change"))
    # Running sum over month ends within each vintage column...
    by_event = dense_balances(cells.withColumnRenamed("k", "kk"), ["currency", "kk"], n)
    # ...then over vintages within each month end.
    by_vintage = dense_balances(
        by_event.select("currency", F.col("p").alias("pp"), F.col("kk").alias("p"),
                        F.col("balance").alias("change")),
        ["currency", "pp"], n)
    balances = by_vintage.select("currency", F.col("p").alias("k"), F.col("pp").alias("p"),
                                 "balance").where(F.col("p") <= F.col("k"))
    rates = period_rates(spark, fx, calendar)
    totals = sum_converted(convert(balances, rates, currency), ["k", "p"])
    grid = (spark.range(1, n).select(F.col("id").cast("int").alias("k"))
            .select("k", F.explode(F.sequence(F.lit(0), F.col("k"))).alias("p")))
    info = rates.select("p", "period_end", "fx_present")
    cutoff = calendar.end_of(F.col("k")) + F.expr("INTERVAL 1 DAY")
    # The grid, the rate table and the totals are all bounded by n * n rows.
    return (grid.join(F.broadcast(info), "p").join(F.broadcast(totals), ["k", "p"], "left")
            .select(cutoff.cast("date").alias("cutoff"), F.col("period_end").alias("month_end"),
                    minor_to_decimal(F.when(F.col("fx_present"), F.col("amount")))
                    .alias(f"total_mrr_in_{currency}")))


def late_rows_restatement(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24,
                          currency: str = "usd", grace_days: int = 3) -> DataFrame:
    """How much each month-end total moved after first reporting, and how many rows caused it.

    A month end E is first reported from rows landed before 00:00 UTC of
    E + ``grace_days`` + 1 days. ``restated`` = final - first reported;
    ``late_rows`` counts rows dated on or before E that landed after that.
    """
    calendar = report_calendar("month", as_of, months)
    event_p = calendar.index_of(local_day(F.col("local_event_timestamp")))
    load_p = calendar.index_of(F.date_sub(utc_day(F.col("loaded_at")), grace_days))
    cells = ledger_until(ledger, calendar).groupBy(
        "currency", event_p.alias("happened"), F.greatest(event_p, load_p).alias("seen")).agg(
        F.sum("mrr_change").alias("change"), F.count("*").alias("n"))
    # Three running sums over the same cells. A late row is missing from the first report of
    # every month end from its event's period up to (not including) the period that first saw it.
    entries = cells.select("currency", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(p).alias("p"), value.alias("change")) for kind, p, value in (
            ("first", "seen", F.col("change")), ("final", "happened", F.col("change")),
            ("late", "happened", F.col("n")), ("late", "seen", -F.col("n")))])).alias("e")).select("currency", "e.*")
    balances = dense_balances(bucket_changes(entries, F.col("p"), ["kind", "currency"], "change"), ["kind", "currency"], calendar.n)
    rates = period_rates(ledger.sparkSession, fx, calendar)
    converted = convert_long(balances, period_rate_rows(rates, currency)).withColumn(
        "converted", F.when(F.col("kind") == "late", F.col("balance")).otherwise(F.col("converted")))
    values = sum_converted(converted, ["kind", "p"]).groupBy("p").agg(*[
        F.max(F.when(F.col("kind") == kind, F.col("amount"))).alias(kind) for kind in ("first", "final", "late")])
    first, final = minor_to_decimal(F.col("first")), minor_to_decimal(F.col("final"))
    # Both sides hold at most one row per month end.
    return rates.select("p", "period_end").join(F.broadcast(values), "p", "left").select(
        F.col("period_end").alias("month_end"), first.alias("first_reported"), final.alias("final"),
        (final - first).cast("decimal(22,2)").alias("restated"),
        F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late_rows"))
