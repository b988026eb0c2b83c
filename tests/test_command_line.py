"""Jobs run from the command line, on the small hand-made tables."""

import pytest

from revmetrics import jobs
from revmetrics.sources.schemas import LEDGER_SCHEMA
from revmetrics.sources.tables import table_path
from tests import fixture_ledger as fixture


@pytest.fixture()
def tables(spark, work):
    for name, df in {"subscription_item_change_events": fixture.ledger(spark), "exchange_rates_from_usd": fixture.fx(spark),
                     "products": fixture.products(spark), "prices": fixture.prices(spark)}.items():
        df.coalesce(1).write.parquet(table_path(work, name))
    return work


def run(job, tables, output, **options):
    args = [part for name, value in options.items() for part in (f"--{name.replace('_', '-')}", str(value))]
    assert jobs.main([job, "--tables", tables, "--output", output, *args]) == 0


def test_report_in_another_currency_and_its_differences(spark, tables):
    when = {"as_of": fixture.AS_OF, "months": 1}
    run("mrr_monthly", tables, f"{tables}/usd", **when)
    run("mrr_monthly", tables, f"{tables}/eur", currency="eur", **when)
    usd, eur = (spark.read.parquet(f"{tables}/{c}").orderBy("month_end").collect() for c in ("usd", "eur"))
    # a dollar is 2 euros on 1 February and 0.8 on 1 March
    assert [str(r.total_mrr_in_usd) for r in usd] == ["108.01", "140.00"]
    assert [str(r.total_mrr_in_eur) for r in eur] == ["216.01", "112.00"]

    spark.read.parquet(f"{tables}/usd").where("month_end > '2024-02-01'").write.parquet(f"{tables}/short")
    run("report_differences", f"{tables}/usd", f"{tables}/differences", expected=f"{tables}/short")
    [row] = spark.read.parquet(f"{tables}/differences").collect()
    assert (str(row.month_end), row.kind, row.actual) == ("2024-01-31", "extra", "108.01")


def test_sql_over_the_tables(spark, tables):
    run("adhoc_sql", tables, f"{tables}/sql", sql="SELECT currency, sum(mrr_change) AS mrr FROM subscription_item_change_events GROUP BY currency")
    assert {tuple(r) for r in spark.read.parquet(f"{tables}/sql").collect()} == {("usd", 11900), ("eur", 0), ("gbp", 2400)}
    run("adhoc_sql", tables, f"{tables}/default")
    assert {tuple(r) for r in spark.read.parquet(f"{tables}/default").collect()} == {("usd", 5, 11900), ("eur", 2, 0), ("gbp", 2, 2400)}


@pytest.mark.parametrize("job", ["landed_ledger", "landed_events_once", "landed_daily_changes"])
def test_landed_files_are_taken_up_run_by_run(spark, work, job):
    rows = fixture.ledger_rows()
    for name, part in (("a", rows[:4]), ("b", [*rows[4:], rows[0]])):
        spark.createDataFrame(part, LEDGER_SCHEMA).write.parquet(f"{work}/landing/{name}")
        run(job, f"{work}/landing", f"{work}/table", checkpoint=f"{work}/checkpoint")
    found = getattr(jobs, job)(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/table")
    assert found.count() == {"landed_ledger": 10, "landed_events_once": 9, "landed_daily_changes": 8}[job]


def test_options_that_a_job_does_not_have_are_refused(capsys):
    for args, message in ((["daily_changes", "--currency", "eur"], "daily_changes has no option --currency"),
                          (["landed_ledger"], "landed_ledger needs --checkpoint")):
        with pytest.raises(SystemExit):
            jobs.main([*args, "--tables", "x", "--output", "y"])
        assert message in capsys.readouterr().err
