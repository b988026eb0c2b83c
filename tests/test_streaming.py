"""Streaming, incremental and ingestion jobs against their batch equivalents."""

import pytest
from pyspark.sql import functions as F

from revmetrics.functions.calendar import Calendar
from revmetrics.plans import ledger as ledger_plans, mrr
from revmetrics.sources.ingest import ingest_ledger, read_curated_ledger
from revmetrics.sources.tables import SchemaMismatchError, read_ledger, table_path
from revmetrics.streaming import incremental, ledger_stream


def land(spark, folder, ledger, years):
    for y in years:
        ledger.where(F.year("loaded_at") == y).coalesce(1).write.parquet(f"{folder}/landed-{y}")


def years_of(ledger):
    return [r[0] for r in ledger.select(F.year("loaded_at")).distinct().orderBy(F.col(
        "year(loaded_at)")).collect()]


@pytest.fixture()
def ledger(spark, data_dir):
    return read_ledger(spark, table_path(f"{data_dir}/sf0.001", "subscription_item_change_events"))


def test_stream_daily_changes_restart_equals_batch(spark, ledger, work):
    years = years_of(ledger)
    land(spark, f"{work}/in", ledger, years[:3])
    ledger_stream.stream_daily_changes(spark, f"{work}/in", f"{work}/t", f"{work}/cp")
    land(spark, f"{work}/in", ledger, years[3:])
    ledger_stream.stream_daily_changes(spark, f"{work}/in", f"{work}/t", f"{work}/cp")
    ledger_stream.stream_daily_changes(spark, f"{work}/in", f"{work}/t", f"{work}/cp")
    got = ledger_stream.read_daily_changes_table(spark, f"{work}/t")
    assert sorted(got.collect()) == sorted(ledger_plans.daily_changes(ledger).collect())


def test_incremental_balances_equal_batch(spark, ledger, work):
    calendar = Calendar.trailing_days("2026-07-01", 24)
    years = years_of(ledger)
    land(spark, f"{work}/in", ledger, years[:4])
    incremental.maintain_daily_balances(spark, f"{work}/in", f"{work}/t", f"{work}/cp", calendar)
    land(spark, f"{work}/in", ledger, years[4:])
    incremental.maintain_daily_balances(spark, f"{work}/in", f"{work}/t", f"{work}/cp", calendar)
    got = incremental.read_daily_balances(spark, f"{work}/t", calendar)
    expected = mrr.mrr_by_currency(ledger, "2026-07-01", 24, "day")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_ingest_appends_each_file_once(spark, ledger, work):
    years = years_of(ledger)
    land(spark, f"{work}/in", ledger, years[:2])
    ingest_ledger(spark, f"{work}/in", f"{work}/t", f"{work}/cp")
    land(spark, f"{work}/in", ledger, years[2:])
    ingest_ledger(spark, f"{work}/in", f"{work}/t", f"{work}/cp")
    ingest_ledger(spark, f"{work}/in", f"{work}/t", f"{work}/cp")
    got = read_curated_ledger(spark, f"{work}/t")
    assert got.schema == ledger.schema
    assert got.exceptAll(ledger).count() == 0 and ledger.exceptAll(got).count() == 0
    parts = spark.read.parquet(f"{work}/t").select("event_month").distinct().count()
    assert parts > 12


def test_ingest_rejects_a_file_without_a_column(spark, ledger, work):
    ledger.drop("currency").coalesce(1).write.parquet(f"{work}/in/bad")
    with pytest.raises(Exception) as info:
        ingest_ledger(spark, f"{work}/in", f"{work}/t", f"{work}/cp")
    assert "missing column currency" in str(info.value)
    assert SchemaMismatchError.__name__


def test_fx_upsert_replaces_redelivered_days(spark, data_dir, work):
    from revmetrics.plans.fx_load import load_fx_rates, read_fx_rates
    from revmetrics.sources.tables import read_fx
    fx = read_fx(spark, table_path(f"{data_dir}/sf0.001", "exchange_rates_from_usd"))
    load_fx_rates(fx, f"{work}/rates")
    # A re-delivery of two days with made-up rates.
    again = spark.createDataFrame(
        [(r.date, '{"usd": 1, "eur": "2.5"}') for r in fx.orderBy("date").limit(2).collect()],
        fx.schema)
    load_fx_rates(again, f"{work}/rates")
    got = read_fx_rates(spark, f"{work}/rates")
    assert got.count() == fx.count()
    first = got.orderBy("date").first()
    assert first.rates == {"usd": 1.0, "eur": 2.5}


def test_a_replayed_first_batch_is_not_written_again(spark, ledger, work):
    calendar = Calendar.trailing_days("2026-07-01", 24)
    land(spark, f"{work}/in", ledger, years_of(ledger)[:1])
    files = []
    for checkpoint in ("first", "lost"):  # a new checkpoint starts again from batch 0
        incremental.maintain_daily_balances(spark, f"{work}/in", f"{work}/t", f"{work}/{checkpoint}", calendar)
        files.append(set(spark.read.parquet(f"{work}/t/v0000000000").inputFiles()))
    assert files[0] == files[1]


def test_incremental_balances_follow_a_moving_window(spark, ledger, work):
    years = years_of(ledger)
    land(spark, f"{work}/in", ledger, years[:6])
    first = Calendar.trailing_days("2026-06-30", 24)
    incremental.maintain_daily_balances(spark, f"{work}/in", f"{work}/t", f"{work}/cp", first)
    land(spark, f"{work}/in", ledger, years[6:])
    for as_of in ("2026-07-01", "2026-08-02"):
        calendar = Calendar.trailing_days(as_of, 24)
        incremental.maintain_daily_balances(spark, f"{work}/in", f"{work}/t", f"{work}/cp", calendar)
        got = incremental.read_daily_balances(spark, f"{work}/t", calendar)
        assert sorted(got.collect()) == sorted(mrr.mrr_by_currency(ledger, as_of, 24, "day").collect())


def test_a_stopped_write_leaves_the_version_before(spark, work):
    from revmetrics.sources.versions import VersionedTable
    schema = "k int, v int"
    table = VersionedTable(spark, f"{work}/t")
    fails = spark.range(3).selectExpr("int(id) AS k", "int(assert_true(id < 0)) AS v")
    for version, expected in ((0, []), (1, [(1, 1), (2, 2)])):
        with pytest.raises(Exception):
            table.upsert(fails, ["k"], version)
        assert sorted(map(tuple, VersionedTable(spark, f"{work}/t").read(schema).collect())) == expected
        table.upsert(spark.createDataFrame([(1, 1 + 8 * version), (2 + version, 2)], schema), ["k"], version)
        if not version:
            assert table.latest() == 0
            expected = [(1, 1), (2, 2)]
    assert sorted(map(tuple, table.read(schema).collect())) == [(1, 9), (2, 2), (3, 2)]


def test_watermarked_days_do_not_depend_on_batches(spark, ledger, work):
    # invented rows: one on time, one landed long after its day, one that moves the watermark on
    row = ledger.where("currency = 'usd'").limit(1)
    for k, (event, loaded, change) in enumerate((
            ("2025-01-01 10:00:00", "2025-01-02 10:00:00", 5), ("2025-01-01 11:00:00", "2025-02-02 10:00:00", 7),
            ("2025-03-01 10:00:00", "2025-03-01 20:00:00", 9))):
        row.withColumns({"local_event_timestamp": F.lit(event).cast("timestamp_ntz"), "loaded_at": F.lit(loaded).cast("timestamp"),
                         "mrr_change": F.lit(change).cast("long")}).write.parquet(f"{work}/in/{k}")
    found = []
    for size in (1, 2**30):
        ledger_stream.stream_daily_changes_watermarked(spark, f"{work}/in", f"{work}/t{size}", f"{work}/c{size}", max_batch_bytes=size)
        found.append([(str(r.date), r.mrr_change_on_day, r.n_rows) for r in ledger_stream.read_watermarked_table(spark, f"{work}/t{size}").collect()])
    assert found == [[("2025-01-01", 5, 1)]] * 2
