"""Table reconciliation: compare an actual result table with an expected one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def diff(actual: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every difference between two tables matched on ``keys``.

    Returns ``(keys..., kind, column, actual, expected)`` with ``kind``
    ``missing`` (key only in expected), ``extra`` (key only in actual) or
    ``unequal`` (one row per differing column, compared NULL-safely as text).
    A missing or extra row shows the side that exists: its value, or a JSON
    object of its values if there are several columns.
    One full outer join on the keys; no row is collected.
    """
    keys = list(keys)
    values = [c for c in actual.columns if c not in keys]
    a = actual.select(*keys, F.lit(True).alias("_in_actual"),
                      *[F.col(c).cast("string").alias(f"_a_{c}") for c in values])
    e = expected.select(*keys, F.lit(True).alias("_in_expected"),
                        *[F.col(c).cast("string").alias(f"_e_{c}") for c in values])
    joined = a.join(e, keys, "full")
    cells = F.filter(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_a_{c}").alias("actual"),
                           F.col(f"_e_{c}").alias("expected")) for c in values]),
        lambda s: ~s["actual"].eqNullSafe(s["expected"]))
    both = F.col("_in_actual").isNotNull() & F.col("_in_expected").isNotNull()
    unequal = joined.where(both).select(*keys, F.explode(cells).alias("cell")).select(
        *keys, F.lit("unequal").alias("kind"), F.col("cell.column").alias("column"),
        F.col("cell.actual").alias("actual"), F.col("cell.expected").alias("expected"))

    def shown(side: str) -> Column:
        cells = [F.col(f"_{side}_{c}").alias(c) for c in values]
        present = F.col("_in_actual" if side == "a" else "_in_expected").isNotNull()
        return F.when(present, cells[0] if len(cells) == 1 else F.to_json(F.struct(*cells)))

    one_side = joined.where(~both).select(
        *keys,
        F.when(F.col("_in_actual").isNull(), "missing").otherwise("extra").alias("kind"),
        F.lit(None).cast("string").alias("column"), shown("a").alias("actual"), shown("e").alias("expected"))
    return unequal.unionByName(one_side)


def verdict(actual: DataFrame, expected: DataFrame, name: str | None = None) -> DataFrame:
    """Pass or fail of two tables compared as multisets of whole rows.

    ``(status, n_missing, n_extra)`` (with ``pair`` first when ``name`` is
    given); ``success`` only when the column lists agree and no row is left
    unmatched either way. ``exceptAll`` keeps repeats, so multiplicity counts.
    """
    same_columns = list(actual.columns) == list(expected.columns)
    missing, extra = ((expected.exceptAll(actual), actual.exceptAll(expected)) if same_columns
                      else (expected, actual))
    none = F.lit(None).cast("long")
    # One row per side, folded into one row.
    counts = missing.agg(F.count("*").alias("n_missing"), none.alias("n_extra")).unionByName(
        extra.agg(none.alias("n_missing"), F.count("*").alias("n_extra"))).agg(
        F.max("n_missing").alias("n_missing"), F.max("n_extra").alias("n_extra"))
    ok = F.lit(same_columns) & (F.col("n_missing") == 0) & (F.col("n_extra") == 0)
    cols = [F.when(ok, "success").otherwise("fail").alias("status"),
            F.col("n_missing").cast("long").alias("n_missing"),
            F.col("n_extra").cast("long").alias("n_extra")]
    if name is not None:
        cols.insert(0, F.lit(name).alias("pair"))
    return counts.select(*cols)
