"""Forecast of the month-end total from its own history.

An ordinary least-squares trend through the month-end totals, computed with
Spark's regression aggregates over the (bounded) report calendar, projected
``horizon`` months ahead with a band of two residual standard deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.functions.money import minor_to_decimal, round_half_away
from revmetrics.operators.series import total_amounts
from revmetrics.plans.mrr import report_calendar


def mrr_forecast(ledger: DataFrame, fx: DataFrame, as_of, months: int = 24, horizon: int = 6,
                 currency: str = "usd") -> DataFrame:
    """Linear-trend forecast of the month-end total for the next ``horizon`` months.

    ``(month_end, forecast_mrr_in_<cur>, lower_mrr_in_<cur>, upper_mrr_in_<cur>,
    n_history, monthly_trend_in_<cur>)``. The history is the ``months + 1``
    closed month ends of ``mrr_monthly`` with a known total.
    """
    calendar = report_calendar("month", as_of, months)
    history = total_amounts(ledger, fx, calendar, target=currency).where(
        F.col("amount").isNotNull()).select(F.col("p").cast("double").alias("x"),
                                            F.col("amount").cast("double").alias("y"))
    # One pass over the (bounded) history; the centred sums give the residual
    # spread without a second pass: SSE = Syy - Sxy^2 / Sxx.
    fit = history.agg(F.regr_slope("y", "x").alias("slope"),
                      F.regr_intercept("y", "x").alias("intercept"),
                      F.count("*").alias("n_history"),
                      F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"),
                      F.regr_syy("y", "x").alias("syy"))
    sse = F.when(F.col("sxx") > 0, F.greatest(
        F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0)))
    sigma = F.sqrt(sse / F.greatest(F.col("n_history") - 2, F.lit(1)))
    future_p = F.explode(F.sequence(F.lit(calendar.n), F.lit(calendar.n + horizon - 1)))
    ahead = fit.select("*", sigma.alias("sigma"), future_p.alias("p"))
    point = F.col("intercept") + F.col("slope") * F.col("p")
    band = F.lit(2.0) * F.coalesce(F.col("sigma"), F.lit(0.0))
    return ahead.select(
        calendar.end_of(F.col("p")).alias("month_end"),
        minor_to_decimal(round_half_away(point)).alias(f"forecast_mrr_in_{currency}"),
        minor_to_decimal(round_half_away(point - band)).alias(f"lower_mrr_in_{currency}"),
        minor_to_decimal(round_half_away(point + band)).alias(f"upper_mrr_in_{currency}"),
        F.col("n_history").cast("long").alias("n_history"),
        minor_to_decimal(round_half_away(F.col("slope"))).alias(f"monthly_trend_in_{currency}"))
