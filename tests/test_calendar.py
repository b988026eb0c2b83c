import datetime as dt

from revmetrics.functions.calendar import Calendar

D = dt.date


def test_closed_month_ends():
    cal = Calendar.closed_month_ends("2026-07-01", 24)
    assert cal.n == 25
    assert cal.first_end == D(2024, 6, 30) and cal.last_end == D(2026, 6, 30)
    assert D(2024, 2, 29) in Calendar.closed_month_ends("2024-03-15", 2).end_dates()


def test_trailing_days_and_weeks():
    days = Calendar.trailing_days("2026-07-01", 24)
    assert days.first_end == D(2024, 7, 1) and days.last_end == D(2026, 6, 30)
    weeks = Calendar.trailing_weeks("2026-07-01", 24)
    assert weeks.first_end == D(2024, 7, 7) and weeks.last_end == D(2026, 6, 28)
    assert all(d.isoweekday() == 7 for d in weeks.end_dates())


def test_index_of_matches_python(spark):
    from pyspark.sql import functions as F
    for cal in [Calendar.closed_month_ends("2024-03-03", 2), Calendar.trailing_weeks("2024-03-03", 2),
                Calendar.trailing_days("2024-03-03", 2)]:
        days = [cal.first_start - dt.timedelta(days=40) + dt.timedelta(days=i) for i in range(160)]
        df = spark.createDataFrame([(d,) for d in days], "d date")
        got = {r.d: r.p for r in df.select("d", cal.index_of(F.col("d")).alias("p")).collect()}
        ends = cal.end_dates()
        for d in days:
            expected = next((i for i, e in enumerate(ends) if e >= d), cal.n)
            assert got[d] == expected, (cal, d)
        ends_df = cal.frame(spark).collect()
        assert [r.period_end for r in ends_df] == ends
