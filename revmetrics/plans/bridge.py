"""What moved the month-end total: customers that came, went, grew or shrank, and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.functions.money import minor_to_decimal, round_half_away
from revmetrics.functions.rates import rate_of
from revmetrics.operators.balances import dense_balances
from revmetrics.operators.currency import period_rate_rows, period_rates
from revmetrics.operators.series import period_changes
from revmetrics.plans.mrr import report_calendar

EFFECTS = ["fx_effect", "new_mrr", "returned_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr"]


def mrr_bridge(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24, currency: str = "usd") -> DataFrame:
    """Each month's way from its opening to its closing MRR, in ``currency``.

    A customer's balances at the month end before are valued twice, at that day's
    rates and at the new month end's: the difference is the exchange-rate effect.
    What is left of the customer's change is new (no ledger row before the month),
    returned (from nothing), lost (to nothing), expansion or contraction. Opening plus
    the six effects is closing. All amounts are NULL if either FX row is missing or
    lacks a usable rate for the target or for a currency with ledger rows so far.

    The ledger is netted per customer, currency and month, and shuffled once by
    customer. Each month's balance is then valued at the rates of its own month end
    and the next, which gives both ends of the bridge without joining months.
    """
    spark, calendar = ledger.sparkSession, report_calendar("month", as_of, months)
    keys = ["customer_id", "currency"]
    balances = dense_balances(period_changes(ledger, calendar, ["customer_id"]).repartition("customer_id"), keys, calendar.n)

    rates = period_rates(spark, fx, calendar)
    pair = F.struct("rate", "target_rate")
    # the rates of the month before, the month itself and the next one, for each month end and currency
    around = period_rate_rows(rates, currency).where("target_rate is not null").select(
        "currency", F.inline(F.array(*[F.struct((F.col("p") + step).alias("p"), F.lit(name).alias("at"), pair.alias("r"))
                                       for name, step in (("before", 1), ("own", 0), ("next", -1))])))
    around = around.groupBy("p", "currency").pivot("at", ["before", "own", "next"]).agg(F.first("r"))

    def value(at: str):
        return round_half_away(F.col("balance").cast("double") / F.col(f"{at}.rate") * F.col(f"{at}.target_rate"))

    def entry(p, had, opening, carried, closing, *needed):
        return F.struct(p.alias("p"), F.lit(had).alias("had"), opening.alias("opening"), carried.alias("carried"), closing.alias("closing"),
                        sum((F.col(at).isNull().cast("int") for at in needed), F.lit(0)).alias("missing"))

    none = F.lit(0).cast("long")
    ends = balances.join(F.broadcast(around), ["p", "currency"], "left").select("customer_id", F.inline(F.array(
        entry(F.col("p"), 0, none, none, value("own"), "before", "own"),
        entry(F.col("p") + 1, 1, value("own"), value("next"), none, "own", "next")))).where(F.col("p").between(1, calendar.n - 1))
    sums = ends.groupBy("customer_id", "p").agg(F.max("had").alias("had"), *(
        F.sum(c).alias(c) for c in ("opening", "carried", "closing", "missing")))

    a, b = F.col("carried"), F.col("closing")
    kind = (F.when(F.col("had") == 0, "new_mrr").when((a <= 0) & (b > 0), "returned_mrr").when((b <= 0) & (a > 0), "lost_mrr")
            .when(b > a, "expansion_mrr").when(b < a, "contraction_mrr"))
    months_ = sums.withColumn("kind", kind).groupBy("p").agg(
        F.sum("opening").alias("opening_mrr"), F.sum(a - F.col("opening")).alias("fx_effect"),
        *(F.sum(F.when(F.col("kind") == effect, b - a)).alias(effect) for effect in EFFECTS[1:]),
        F.sum("closing").alias("closing_mrr"), F.sum("missing").alias("missing"))

    usable = rate_of(F.col("rates"), currency).isNotNull()
    both = usable & F.coalesce(F.lag(usable).over(Window.orderBy("p")), F.lit(False))  # one row a month
    known = rates.select("p", F.col("period_end").alias("month_end"), F.coalesce(both, F.lit(False)).alias("known")).where("p > 0")
    amounts = ["opening_mrr", *EFFECTS, "closing_mrr"]
    valid = F.col("known") & (F.coalesce("missing", F.lit(0)) == 0)
    return known.join(months_, "p", "left").select(
        "month_end", *(F.when(valid, minor_to_decimal(F.coalesce(c, F.lit(0)))).alias(c) for c in amounts))
