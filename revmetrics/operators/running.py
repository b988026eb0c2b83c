"""Running sums that stay parallel when one key holds a large share of rows.

A plain ``sum() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a
key to one task. Here each key is split into ordered buckets (for example
days): the bucket totals are aggregated (partially, before any shuffle) and
accumulated into a carry-in per bucket, and the row-level running sum runs
per key and bucket, then adds the carry-in. A hot key is thus spread over as
many tasks as it has buckets, and the only per-key window left runs over
bucket totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_running_sum(rows: DataFrame, keys: Sequence[str], bucket: Column,
                      order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same keys ordered at or before this one.

    ``bucket`` must be a non-decreasing function of ``order`` (rows with a
    smaller bucket always come first). Rows equal in ``order`` are peers and
    share one value (RANGE frame).
    """
    keys = list(keys)
    tagged = rows.withColumn("_bucket", bucket)
    totals = tagged.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    w_bucket = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_bucket", F.coalesce(F.sum("_bucket_total").over(w_bucket),
                                                       F.lit(0)).alias("_carry"))
    w_rows = Window.partitionBy(*keys, "_bucket").orderBy(*order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = tagged.join(carry, [*keys, "_bucket"], "inner")
    return joined.withColumn(out, F.col("_carry") + F.sum(value).over(w_rows)).drop(
        "_bucket", "_carry")
