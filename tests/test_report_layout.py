"""Order and shape of stored reports."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import revmetrics.jobs as jobs
from revmetrics.operators.ordering import number_rows, write_in_order
from revmetrics.plans.reports import pivot_report, report_order


def rows_by_file_name(folder):
    return [row for path in sorted(glob.glob(f"{folder}/part-*")) for row in pq.read_table(path).to_pylist()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_by_price_report_is_stored_in_report_order(spark, data_dir, work, name):
    folder = os.path.join(data_dir, name)
    jobs.mrr_by_price_ordered(spark, folder, output=work)
    stored = rows_by_file_name(work)
    expected = sorted(
        (r.asDict() for r in jobs.mrr_by_price_monthly(spark, folder).collect()),
        key=lambda r: (-r["month_end"].toordinal(), r["total_mrr_in_usd"] is None, -(r["total_mrr_in_usd"] or 0),
                       r["product_id"].encode(), r["price_id"].encode()))
    assert [r.pop("pos") for r in stored] == list(range(len(expected)))
    assert stored == expected


def test_order_holds_across_many_files(spark, work):
    # made-up amounts with ties, negative values and nulls
    rows = [("2024-01-31" if i % 2 else "2024-02-29", f"p{i % 7}", f"q{i:03d}", None if i % 5 == 0 else (i % 9) - 4) for i in range(300)]
    df = spark.createDataFrame(rows, "month_end string, product_id string, price_id string, total_mrr_in_usd int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_in_order(df.repartition(3), report_order(), work)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{work}/part-*")) > 1
    expected = sorted(rows, key=lambda r: (r[0] != "2024-02-29", r[3] is None, -(r[3] or 0), r[1], r[2]))
    assert [tuple(r.values()) for r in rows_by_file_name(work)] == [(i, *row) for i, row in enumerate(expected)]


def test_numbering_within_groups(spark):
    df = spark.range(200).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 200).alias("v"))
    found = {(r.g, r.v): (r.pos, r.size) for r in number_rows(df.repartition(5), ["v"], "g").collect()}
    for g in range(3):
        values = sorted(i * 7 % 200 for i in range(200) if i % 3 == g)
        assert [found[g, v] for v in values] == [(k, len(values)) for k in range(len(values))]
    assert number_rows(df.limit(0), ["v"]).count() == 0


def test_pivot_keeps_series_with_equal_labels_apart(spark):
    rows = [("a", None, "2024-01-31", 1), ("b", None, "2024-01-31", 2), ("b", None, "2024-02-29", None), ("a", None, "2023-12-31", 9)]
    df = spark.createDataFrame(rows, "id string, label string, month_end string, amount int")
    grid = pivot_report(df, "month_end", "amount", ["id", "label"], ["2024-02-29", "2024-01-31"])
    assert grid.columns == ["id", "label", "2024-02-29", "2024-01-31"]
    assert sorted(map(tuple, grid.collect())) == [("a", None, None, 1), ("b", None, None, 2)]


def test_pivoted_report_holds_every_amount(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    long = {(r.product_id, r.price_id, str(r.month_end)): r.total_mrr_in_usd for r in jobs.mrr_by_price_monthly(spark, folder).collect()}
    grid = jobs.mrr_by_price_pivoted(spark, folder)
    ends = grid.columns[4:]
    assert len(ends) == 25 and ends == sorted(ends, reverse=True)
    rows = grid.collect()
    assert {(r.product_id, r.price_id) for r in rows} == {key[:2] for key in long} and len(rows) == len({key[:2] for key in long})
    assert all(r[end] == long.get((r.product_id, r.price_id, end)) for r in rows for end in ends)
