"""The ledger table that holds each event once, across batches, restarts and stops."""

import datetime as dt
import time

import pytest

from revmetrics.sources.schemas import LEDGER_SCHEMA
from revmetrics.streaming.ledger_stream import read_events_once, stream_events_once
from tests import fixture_ledger as fixture


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(3).write.parquet(f"{folder}/landing/{name}")


def ids(spark, folder):
    return sorted(r.id for r in read_events_once(spark, f"{folder}/table").select("id").collect())


def run(spark, folder, **options):
    return stream_events_once(spark, f"{folder}/landing", f"{folder}/table", f"{folder}/checkpoint", **options)


def test_copies_are_dropped_however_late_they_arrive(spark, work):
    rows = fixture.ledger_rows()
    # made-up twins: equal in all but the id, whose case and spaces count
    twins = [(name, *rows[0][1:]) for name in ("SICE_000", " sice_000", "")]
    land(spark, [*rows[:5], rows[0], rows[0], *twins], work, "first")
    run(spark, work)
    assert ids(spark, work) == sorted(r[0] for r in [*rows[:5], *twins])
    late = dt.timedelta(days=400)
    copies = [(*row[:3], row[3] + late, *row[4:]) for row in (rows[0], rows[3], twins[2])]
    land(spark, [*copies, *rows[3:]], work, "a year later")
    run(spark, work)
    run(spark, work)  # nothing new has landed
    stored = read_events_once(spark, f"{work}/table")
    assert stored.columns == LEDGER_SCHEMA.names
    assert sorted(r.id for r in stored.collect()) == sorted(r[0] for r in [*rows, *twins])
    assert {r.id: r.mrr_change for r in stored.collect()}["sice_003"] == rows[3][-1]


def test_a_stopped_run_goes_on_without_loss_or_repeats(spark, work):
    rows = [(f"e{i % 70}", *fixture.ledger_rows()[0][1:]) for i in range(100)]
    for k in range(5):
        land(spark, rows[20 * k:20 * k + 20], work, f"file-{k}")
    query = run(spark, work, max_batch_bytes=1, wait=False)  # a batch for every file
    deadline = time.time() + 60
    while query.isActive and not query.recentProgress and time.time() < deadline:
        time.sleep(0.05)
    query.stop()
    run(spark, work)
    assert ids(spark, work) == sorted(f"e{i}" for i in range(70))


@pytest.mark.parametrize("provider", [None, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"])
def test_session_settings_stay_as_they_were(spark, work, provider):
    key = "spark.sql.streaming.stateStore.providerClass"
    default = spark.conf.get(key)
    if provider:
        spark.conf.set(key, provider)
    land(spark, fixture.ledger_rows(), work, "all")
    run(spark, work)
    assert spark.conf.get(key) == (provider or default)
    spark.conf.unset(key)
