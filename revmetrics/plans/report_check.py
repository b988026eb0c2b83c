"""Verdicts on stored report documents: does a document say what the expected report says?

Documents are compared as JSON values, not as text: the order of an object's
fields and white space don't matter, the order of an array does. Spark's VARIANT
type holds a document of any shape and writes it in one normal form, so documents
are compared by executors without a schema. One that is no valid JSON (repeated
field names included) gets its own verdict and fails no other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUBMISSIONS = "submission string, expected string, document string"


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Stored submissions, one JSON object a line: its name, the report it names, and the document's text."""
    return spark.read.schema(SUBMISSIONS).json(path)


def read_expected_reports(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Stored expected reports by name: (name, document), a document a line."""
    found = spark.createDataFrame([], "name string, document string")
    for name, path in paths.items():
        found = found.unionByName(spark.read.text(path).select(F.lit(name).alias("name"), F.col("value").alias("document")))
    return found


def _value(document: Column) -> Column:
    """A document as a VARIANT; NULL if its text is not exactly one valid JSON value."""
    # within an array and followed by a mark, since the parser stops after the first value
    wrapped = F.try_parse_json(F.concat(F.lit("["), document, F.lit(",0]")))
    parts = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when((F.size(parts) == 2) & (F.to_json(parts[1]) == "0"), parts[0])


def _elements(value: Column) -> Column:
    """The elements of a document's data, each in normal form."""
    data = F.coalesce(F.try_variant_get(value, "$.data", "array<variant>"), F.array().cast("array<variant>"))
    return F.transform(data, lambda element: F.to_json(element))


def check_reports(submissions: DataFrame, expected: DataFrame) -> DataFrame:
    """A verdict for each submission (submission, expected, document) against expected reports (name, document).

    Returns submission, expected (the name given), status (``success`` if both
    documents have the same fields and values at every depth, else ``fail``), error
    and rows_unequal, the number of places in ``data`` where the elements differ or
    one side has none. error is ``Invalid JSON``, ``Missing metric field`` (no report
    named) or ``Invalid metric`` (no such report), the first that applies, or NULL.
    With an error, rows_unequal is NULL. A null document is no valid JSON.
    """
    reports = expected.select(F.col("name").alias("expected"), _value(F.col("document")).alias("report"), F.lit(True).alias("known"))
    joined = submissions.select("submission", "expected", _value(F.col("document")).alias("value")).join(reports, "expected", "left")
    error = (F.when(F.col("value").isNull(), "Invalid JSON").when(F.coalesce("expected", F.lit("")) == "", "Missing metric field")
             .when(F.col("known").isNull(), "Invalid metric"))
    same = F.to_json("value") == F.to_json("report")
    unequal = F.size(F.filter(F.zip_with(_elements(F.col("value")), _elements(F.col("report")), lambda a, b: ~a.eqNullSafe(b)),
                              lambda differs: differs))
    return joined.withColumn("error", error).select(
        "submission", "expected", F.when(F.col("error").isNull() & same, "success").otherwise("fail").alias("status"), "error",
        F.when(F.col("error").isNull(), unequal).cast("long").alias("rows_unequal"))
