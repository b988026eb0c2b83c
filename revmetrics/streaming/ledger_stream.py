"""Streaming daily changes from landed ledger files.

Ledger files land in a folder in landing order. Three jobs read them as a
stream with the declared schema:

- ``stream_daily_changes`` keeps the exact net change and row count per
  merchant-local day and currency. Late rows update their day whenever they
  land. The streaming state holds one row per day and currency (bounded by
  the calendar), each micro-batch upserts the days it changed as a new
  complete version of the table, and the checkpoint makes a restart resume
  without losing or double counting rows (a replayed batch is skipped).
- ``stream_daily_changes_watermarked`` finalises each day once the event-time
  watermark has passed it by the lateness allowance, appends it exactly once
  through the file sink, and drops rows that landed later than that.
- ``stream_events_once`` keeps a copy of the ledger without repeated deliveries,
  however far apart the copies of an event arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmetrics.functions.time import local_day, utc_day, wall_clock_instant
from revmetrics.sources.schemas import LEDGER_SCHEMA
from revmetrics.sources.versions import VersionedTable

DAY_KEYS = ["date", "currency"]
DAY_CHANGES = "date date, currency string, mrr_change_on_day bigint, n_rows bigint"
# Input of one micro-batch at most, so that a long backlog is worked off in steps that fit the cluster.
MAX_BATCH_BYTES = 64 * 2**30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_ledger_stream(spark: SparkSession, source_dir: str,
                       max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """The landed ledger files as a stream, oldest file first."""
    return (spark.readStream.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxBytesPerTrigger", max_batch_bytes).parquet(source_dir))


def stream_daily_changes(spark: SparkSession, source_dir: str, table_dir: str,
                         checkpoint_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES,
                         wait: bool = True):
    """Keep ``(date, currency, mrr_change_on_day, n_rows)`` current in ``table_dir``.

    Processes every file landed so far (``availableNow``) and stops; run it
    again whenever new files land. Returns the streaming query handle.
    """
    rows = read_ledger_stream(spark, source_dir, max_batch_bytes)
    table = VersionedTable(spark, table_dir)
    days = rows.groupBy(local_day(F.col("local_event_timestamp")).alias("date"), "currency").agg(
        F.sum("mrr_change").alias("mrr_change_on_day"), F.count("*").alias("n_rows"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, DAY_KEYS, batch_id)

    query = (days.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def read_daily_changes_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return VersionedTable(spark, table_dir).read(DAY_CHANGES)


def stream_daily_changes_watermarked(spark: SparkSession, source_dir: str, table_dir: str,
                                     checkpoint_dir: str, lateness_days: int = 3,
                                     max_batch_bytes: int = MAX_BATCH_BYTES, wait: bool = True):
    """Append each finished local day to ``table_dir`` once, after ``lateness_days``.

    Event time is the merchant wall clock read as an instant, so windows
    align with local midnights whatever the session time zone. A row is late if
    it landed more than the allowance after its day ended. That is decided from
    its own ``loaded_at``, so the size of a batch does not change the result, as
    long as files land in the order of their load times: the watermark follows the
    newest event read, and rows of a file that lands out of turn can fall behind it.
    """
    rows = read_ledger_stream(spark, source_dir, max_batch_bytes).withColumn(
        "event_time", wall_clock_instant(F.col("local_event_timestamp")))
    closed = F.date_trunc("day", "event_time") + F.make_dt_interval(F.lit(lateness_days + 1))
    days = (rows.where(F.col("loaded_at") <= closed).withWatermark("event_time", f"{lateness_days} days")
            .groupBy(F.window("event_time", "1 day"), "currency")
            .agg(F.sum("mrr_change").alias("mrr_change_on_day"), F.count("*").alias("n_rows"))
            .select(utc_day(F.col("window.start")).alias("date"), "currency",
                    "mrr_change_on_day", "n_rows"))
    query = (days.writeStream.outputMode("append").format("parquet")
             .option("path", table_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def read_watermarked_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(DAY_CHANGES).parquet(table_dir)


def stream_events_once(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       max_batch_bytes: int = MAX_BATCH_BYTES, wait: bool = True):
    """Append every ledger event to ``table_dir`` once, by its exact ``id``.

    The ids seen so far are the query's state, without a time limit, so a copy
    that arrives months later is still known. They lie in RocksDB on the
    executors' disks with changes saved to the checkpoint, in as many parts as
    ``spark.sql.shuffle.partitions`` says at the first start: choose it for the
    ids of years, as it stays fixed. A batch looks up its own ids only; the table
    is never read. Of several copies any one may stay. The file sink's log and the
    checkpoint make a restart neither lose nor repeat an event.
    """
    rows = read_ledger_stream(spark, source_dir, max_batch_bytes).dropDuplicates(["id"])
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # read when the query starts
    try:
        query = (rows.writeStream.outputMode("append").format("parquet").option("path", table_dir)
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    if wait:
        query.awaitTermination()
    return query


def read_events_once(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events that finished batches have appended."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_dir)
