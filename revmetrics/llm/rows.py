"""Helpers shared by the operators: Arrow batches, stored tables, bound expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revmetrics.session import fresh_dir

# Rows per Arrow batch: bounds a Python worker's memory when texts are long.
BATCH_ROWS = 1000
# Bytes of text after which a task hands on what it has made so far.
SLICE_BYTES = 8_000_000


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS`` where it is larger."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of each row; a null text becomes the empty text."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def map_arrow(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with bounded batches."""
    bound_batches(df.sparkSession)
    return df.mapInArrow(work, schema)


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Split batches so that the texts of one slice hold about ``limit`` characters at most.

    A single longer text forms a slice of its own. Yields each slice with its
    texts as Python strings.
    """
    for batch in batches:
        texts = batch.column(column).to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            n = len(text or "")
            if size and size + n > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += n
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def list_array(values: np.ndarray, lengths: list[int], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from the rows' values laid end to end."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def stored(df: DataFrame, name: str, partition_by: str | None = None, group_rows: int | None = None,
           compression: str | None = None) -> DataFrame:
    """Write a table into the session's shared work folder and read it back.

    What follows starts from the files, so a lost executor costs no more than
    rereading them, and nothing upstream is computed twice. Tables whose rows
    hold megabytes set ``group_rows``: so many rows are held in memory at a
    time when they are written or read, instead of a hundred and more.
    ``compression`` replaces the session's codec.
    """
    path = fresh_dir(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]
