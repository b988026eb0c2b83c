"""Churn scores: what is known at each date, and accuracy on customers whose future is known."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel

import revmetrics.jobs as jobs
from revmetrics.plans.churn import churn_probability, churn_quality, customer_states, train_churn
from tests import fixture_ledger as fixture
from tests.compare import duck

PAYING = """
SELECT DISTINCT customer_id FROM (
  SELECT customer_id, currency, sum(mrr_change) AS mrr
  FROM (SELECT DISTINCT ON (id) * FROM subscription_item_change_events WHERE local_event_timestamp < TIMESTAMP '{at}')
  GROUP BY ALL) WHERE mrr > 0
"""


def test_states_know_only_what_happened_before_their_date(spark):
    events = [  # one made-up customer for each product name
        ("2023-05-01 00:00:00", "usd", "stays", "p", 100), ("2023-08-01 00:00:00", "usd", "leaves", "p", 100),
        ("2023-12-31 23:59:59", "usd", "leaves", "p", -100), ("2024-01-01 00:00:00", "eur", "returns", "p", 50),
        ("2023-06-30 12:00:00", "usd", "returns", "p", -50), ("2024-07-01 00:00:00", "usd", "too late", "p", 100)]
    ledger = fixture.ledger(spark, events)
    states = customer_states(ledger.unionByName(ledger), "2024-07-01", horizon=6, past_dates=2)
    found = {(r.customer_id[4:], r.date.isoformat()): (r.pays, r.left) for r in states.collect()}
    assert found == {
        ("stays", "2023-07-01"): (True, 0), ("stays", "2024-01-01"): (True, 0), ("stays", "2024-07-01"): (True, None),
        ("leaves", "2024-01-01"): (False, None), ("leaves", "2024-07-01"): (False, None),
        ("returns", "2023-07-01"): (False, None), ("returns", "2024-01-01"): (False, None), ("returns", "2024-07-01"): (True, None)}


def test_without_examples_every_chance_is_even(spark):
    states = customer_states(fixture.ledger(spark), dt.date(2023, 12, 1))
    assert train_churn(states) is None
    assert {r.churn_probability for r in churn_probability(None, states).collect()} == {0.5}
    assert tuple(churn_quality(states, dt.date(2023, 12, 1)).first()) == (0, 0, None, None)


@pytest.fixture(scope="module")
def scored(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("churn"))
    return jobs.customer_churn_scores(spark, f"{data_dir}/sf0.1", output=folder).collect(), folder


def test_scores_tell_who_leaves(scored, data_dir):
    scores = {r.customer_id: r.churn_probability for r in scored[0]}
    con = duck(f"{data_dir}/sf0.1")
    now, later = ({r[0] for r in con.sql(PAYING.format(at=at)).fetchall()} for at in ("2026-07-01", "2027-01-01"))
    assert set(scores) == now and len(scored[0]) == len(now) and all(0 <= s <= 1 for s in scores.values())
    left, stayed = [scores[c] for c in now - later], [scores[c] for c in now & later]
    assert len(left) >= 100 and 0.5 * len(left) <= sum(scores.values()) <= 2 * len(left)
    assert sum((a > b) + 0.5 * (a == b) for a in left for b in stayed) / len(left) / len(stayed) >= 0.65


def test_model_and_its_quality_are_stored(spark, scored):
    quality = spark.read.parquet(f"{scored[1]}/quality").first()
    assert quality.n_left > 10 and quality.area_under_curve > 0.65
    model = PipelineModel.load(f"{scored[1]}/model")
    again = churn_probability(model, spark.read.parquet(f"{scored[1]}/states").where("date = '2026-07-01' and pays"))
    assert {r.customer_id: r.churn_probability for r in again.collect()} == {r.customer_id: r.churn_probability for r in scored[0]}
