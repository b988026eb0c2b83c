"""Row numbers and files in a global order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.session import fresh_dir

# monotonically_increasing_id holds the partition's number above these bits.
_ROW_BITS = 33


def number_rows(rows: DataFrame, order: Sequence[str | Column], group: str | None = None) -> DataFrame:
    """Number rows from 0 in the given order: adds ``pos``, and ``size``, the number of rows.

    With ``group``, every value of that column is numbered and counted on its own.
    The rows are dealt out in ranges, sorted and stored. Only one row for each range
    (and group) is then summed up one after another, so all tasks share in numbering
    a large group, and a lost executor costs no more than rereading files.
    """
    spark, keys = rows.sparkSession, [F.col(group) if group else F.lit(0)]
    ordered = rows.repartitionByRange(*([group] if group else []), *order).sortWithinPartitions(*([group] if group else []), *order)
    path = fresh_dir(spark, "ordered-rows")
    ordered.withColumn("pos", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).select("*", F.shiftright("pos", _ROW_BITS).alias("_part"), keys[0].alias("_group"))
    whole = Window.partitionBy("_group")
    parts = ordered.groupBy("_group", "_part").agg(F.min("pos").alias("first"), F.count("*").alias("n")).select(
        "_group", "_part", F.sum("n").over(whole).alias("size"),
        (F.sum("n").over(whole.orderBy("_part")) - F.col("n") - F.col("first")).alias("_shift"))
    return ordered.join(parts, ["_group", "_part"]).withColumn("pos", F.col("pos") + F.col("_shift")).drop("_group", "_part", "_shift")


def write_in_order(rows: DataFrame, order: Sequence[str | Column], path: str, mode: str = "overwrite") -> None:
    """Store rows with their place (``pos``) in files that follow the order.

    The files, read one after another by name, give the rows by ascending ``pos``.
    """
    numbered = number_rows(rows, order).select("pos", *rows.columns)
    numbered.repartitionByRange("pos").sortWithinPartitions("pos").write.mode(mode).parquet(path)
