"""Resumable landing of raw ledger files into the curated ledger table.

The landing folder is read as a file stream, so Spark's checkpoint remembers
which files were loaded and each run appends only new ones. Every file of a
micro-batch is checked against the declared schema before anything is
written; a missing or mistyped column fails the run. Each batch writes the
partitions ``event_month=<yyyymm>/ingest_batch=<id>`` with dynamic partition
overwrite, so a batch replayed after a stop replaces its own output instead
of adding to it: nothing is lost or duplicated. Rows are stored unchanged,
repeated deliveries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmetrics.sources.schemas import LEDGER_SCHEMA
from revmetrics.sources.tables import check_schema

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def ingest_ledger(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                  max_batch_bytes: int = 64 * 2**30, wait: bool = True):
    """Append the files landed since the last run to the table at ``table_dir``."""
    stream = (spark.readStream.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxBytesPerTrigger", max_batch_bytes).parquet(landing_dir)
              .withColumn("_file", F.col("_metadata.file_path")))

    def land(batch: DataFrame, batch_id: int) -> None:
        files = [r[0] for r in batch.select("_file").distinct().collect()]
        for path in files:
            check_schema(spark.read.parquet(path).schema, LEDGER_SCHEMA, path)
        day = F.col("local_event_timestamp").cast("date")
        out = batch.select(*LEDGER_COLUMNS,
                           (F.year(day) * 100 + F.month(day)).cast("int").alias("event_month"),
                           F.lit(batch_id).cast("long").alias("ingest_batch"))
        # a month's rows meet in a few tasks, so each batch adds a few files to it
        (out.repartition("event_month", F.pmod(F.xxhash64("id"), F.lit(8))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_month", "ingest_batch").parquet(table_dir))

    query = (stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def read_curated_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated table's rows with the declared ledger columns."""
    return spark.read.parquet(table_dir).select(
        *[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
