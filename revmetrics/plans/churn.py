"""Which paying customers are likely to leave in the coming months?

The ledger's past gives the examples: what was known of a customer at an earlier
date, and whether the customer still paid ``HORIZON`` months later. Dates lie one
horizon apart, back from the report date, so the last known outcomes are those at
the report date itself, and nothing after it is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.functions.calendar import add_months, as_date

HORIZON = 6
PAST_DATES = 6
# Parts of the customers; one of them is held out to judge the model.
FOLDS = 5
# Days and counts, taken as logarithms: a month matters more in the first year than in the fifth.
SIGNALS = ["tenure", "since_last_change", "oldest_item", "newest_item", "running_items", "ended_items", "n_changes", "n_cuts"]
QUALITY = "n_customers bigint, n_left bigint, expected_left double, area_under_curve double"


def customer_states(ledger: DataFrame, as_of, horizon: int = HORIZON, past_dates: int = PAST_DATES) -> DataFrame:
    """What is known of every customer at ``as_of`` and at dates before it, ``horizon`` months apart.

    One row per customer and date after the customer's first ledger row: date, pays
    (a positive balance in some currency; every event id counts once), the signals,
    and left: whether a paying customer pays no more at the next date (NULL at
    ``as_of``, the last one). Rows from ``as_of`` on are not read. Changes are
    netted per item between two dates before any of them counts for several dates.
    """
    dates = [add_months(as_date(as_of), -horizon * k) for k in range(past_dates, -1, -1)]
    time = F.col("local_event_timestamp")
    events = ledger.where(time < F.lit(dates[-1]).cast("timestamp_ntz")).select(
        "id", "customer_id", "subscription_item_id", "currency", "mrr_change", time.cast("date").alias("day")).dropDuplicates(["id"])
    p = sum(((F.col("day") >= F.lit(date)).cast("int") for date in dates), F.lit(0))
    keys = ["customer_id", "subscription_item_id", "currency"]
    steps = events.groupBy(*keys, p.alias("p")).agg(
        F.sum("mrr_change").alias("balance"), F.min("day").alias("first"), F.max("day").alias("last"),
        F.count("*").alias("n_changes"), F.count_if(F.col("mrr_change") < 0).alias("n_cuts"))
    sums = [F.sum(c).alias(c) for c in ("balance", "n_changes", "n_cuts")]
    span = [F.min("first").alias("first"), F.max("last").alias("last")]
    items = steps.withColumn("p", F.explode(F.sequence("p", F.lit(len(dates) - 1)))).groupBy(*keys, "p").agg(*sums, *span)
    running = F.col("balance") > 0
    currencies = items.groupBy("customer_id", "currency", "p").agg(
        *sums, *span, F.count_if(running).alias("running_items"), F.count_if(~running).alias("ended_items"),
        F.min(F.when(running, F.col("first"))).alias("oldest"), F.max(F.when(running, F.col("first"))).alias("newest"))
    customers = currencies.groupBy("customer_id", "p").agg(
        (F.max("balance") > 0).alias("pays"), *span, F.min("oldest").alias("oldest"), F.max("newest").alias("newest"),
        *(F.sum(c).alias(c) for c in ("running_items", "ended_items", "n_changes", "n_cuts")))

    date = F.element_at(F.array(*map(F.lit, dates)), F.col("p") + 1)
    days = {"tenure": "first", "since_last_change": "last", "oldest_item": "oldest", "newest_item": "newest"}
    signals = {name: F.log1p(F.coalesce(F.datediff(date, days[name]) if name in days else F.col(name), F.lit(0)).cast("double"))
               for name in SIGNALS}
    after = F.lead("pays").over(Window.partitionBy("customer_id").orderBy("p"))
    return customers.select("customer_id", date.alias("date"), "pays", *(signal.alias(name) for name, signal in signals.items()),
                            F.when(F.col("pays"), (~after).cast("int")).alias("left"))


def train_churn(examples: DataFrame) -> PipelineModel | None:
    """A logistic model of ``left``; None without any example."""
    known = examples.where("left is not null")
    if known.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=SIGNALS, outputCol="signals"),
                            LogisticRegression(featuresCol="signals", labelCol="left", regParam=0.001)]).fit(known)


def churn_probability(model: PipelineModel | None, customers: DataFrame) -> DataFrame:
    """Adds ``churn_probability``; one half for everyone where no model could be trained."""
    if model is None:
        return customers.withColumn("churn_probability", F.lit(0.5))
    scored = model.transform(customers)
    return scored.select(*customers.columns, vector_to_array("probability")[1].alias("churn_probability"))


def churn_quality(states: DataFrame, as_of, horizon: int = HORIZON) -> DataFrame:
    """How well a model does on customers and a date that it was not trained on.

    It learns from four fifths of the customers, up to the outcomes known one
    horizon before ``as_of``, and scores the others' chance of leaving by ``as_of``.
    One row: customers scored, how many left, how many were expected to, and the
    chance that one who left scores above one who stayed (NULL if all did the same).
    """
    held_out, last = _fold("customer_id") == 0, add_months(as_date(as_of), -horizon)
    model = train_churn(states.where(~held_out & (F.col("date") < F.lit(last))))
    scored = churn_probability(model, states.where(held_out & (F.col("date") == F.lit(last)) & F.col("left").isNotNull()))
    n, left, expected = scored.agg(F.count("*"), F.coalesce(F.sum("left"), F.lit(0)), F.sum("churn_probability")).first()
    area = None
    if 0 < left < n:
        area = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="left", numBins=0).evaluate(scored)
    return states.sparkSession.createDataFrame([(n, left, expected, area)], QUALITY)


def _fold(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FOLDS))


def score_date(states: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The customers that pay at the report date."""
    return states.where((F.col("date") == F.lit(as_date(as_of))) & F.col("pays"))
