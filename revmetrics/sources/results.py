"""Result and report files: CSV folders, nested JSON report documents, tables.

Reports are small by construction (a calendar's worth of rows, or a top-k
cut), which is what makes nesting them into one document safe. Large results
belong in tables or CSV folders, written in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write a result as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_result_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a result as a CSV folder with a header row; NULL becomes an empty field."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def read_result_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV folder back as text rows with the header's columns.

    Every column is a string; an empty field comes back as ``''``. A folder
    holding no rows reads back as no rows.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("emptyValue", "").option("mode", "FAILFAST")
            .option("enforceSchema", False)  # other names or another order in the header fail the read
            .csv(path))
    # The CSV parser reads an empty field as NULL; in these files an empty
    # field always stands for an empty value.
    return rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def to_report(rows: DataFrame, metadata: dict, columns: Sequence[str],
              order: Sequence | None = None, pivot: dict | None = None) -> DataFrame:
    """Nest ordered text rows and metadata into one report document row.

    ``rows`` must already hold its report columns as strings (``''`` for a
    missing value, since JSON drops NULL fields). ``order`` is a list of sort
    columns (prefix with ``-`` for descending) used to order ``data``; it is
    applied inside the array so the order survives as part of the value.
    """
    columns = list(columns)
    order = list(order or [])
    keys = [(spec.lstrip("-"), spec.startswith("-")) for spec in order]
    sort_fields = [F.struct(*[F.col(c) for c in columns]).alias("row")]
    items = F.collect_list(F.struct(*[F.col(f"_k{i}") for i in range(len(keys))], *sort_fields))
    staged = rows
    for i, (name, desc) in enumerate(keys):
        staged = staged.withColumn(f"_k{i}", F.col(name))
    def compare(a, b):
        result = F.lit(0)
        for i, (_name, desc) in reversed(list(enumerate(keys))):
            x, y = (b, a) if desc else (a, b)
            result = (F.when(x[f"_k{i}"] < y[f"_k{i}"], -1)
                      .when(x[f"_k{i}"] > y[f"_k{i}"], 1).otherwise(result))
        return result
    data = F.transform(F.array_sort(items, compare), lambda x: x["row"]) if keys else \
        F.transform(items, lambda x: x["row"])
    meta_cols = [F.lit(v).alias(k) if not isinstance(v, (list, tuple))
                 else F.array(*[F.lit(x) for x in v]).alias(k) for k, v in metadata.items()]
    out = staged.agg(data.alias("data"))
    out = out.select(*meta_cols, "data", F.array(*[F.lit(c) for c in columns]).alias("columns"))
    if pivot is not None:
        out = out.withColumn("pivot", F.struct(*[F.lit(v).alias(k) for k, v in pivot.items()]))
    return out


def write_report_json(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write report document rows as JSON files (one document per line)."""
    report.coalesce(1).write.mode(mode).json(path)


REPORT_ROW_FIELDS = ["month_end", "product_id", "price_id", "product_name", "price_nickname",
                     "total_mrr_in_usd"]


def report_schema(row_fields: Sequence[str] = REPORT_ROW_FIELDS) -> T.StructType:
    """Schema of stored report documents; absent fields read as NULL."""
    row = T.StructType([T.StructField(f, T.StringType()) for f in row_fields])
    return T.StructType([
        T.StructField("metric", T.StringType()),
        T.StructField("dimensions", T.ArrayType(T.StringType())),
        T.StructField("grain", T.StringType()),
        T.StructField("filter", T.StringType()),
        T.StructField("data", T.ArrayType(row)),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("pivot", T.MapType(T.StringType(), T.StringType())),
    ])


def read_reports(spark: SparkSession, path: str,
                 row_fields: Sequence[str] = REPORT_ROW_FIELDS) -> DataFrame:
    """Flatten stored report documents: one row per data element with its position.

    ``(metric, grain, filter, pos, <row fields>...)``; ``pos`` is 0-based.
    """
    docs = spark.read.schema(report_schema(row_fields)).json(path)
    return docs.select("metric", "grain", "filter", F.posexplode("data").alias("pos", "row")) \
        .select("metric", "grain", "filter", F.col("pos").cast("int").alias("pos"),
                *[F.col("row")[f].alias(f) for f in row_fields])
