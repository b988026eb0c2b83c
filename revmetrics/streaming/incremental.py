"""A daily balance table kept current batch by batch.

Instead of recomputing history, each landed batch is reduced to its daily
changes per currency, turned into a running delta (a late row restates every
later day of its currency), and merged with the previous version of the table.
The table is keyed by date and currency and reaches to the last event day seen,
so a later report window finds its days in it. It stays small whatever the
ledger's size.

Every batch commits a complete version; a replayed batch is skipped, and a
restart resumes from the last committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmetrics.functions.calendar import Calendar
from revmetrics.functions.time import local_day
from revmetrics.operators.balances import bucket_changes, dense_balances
from revmetrics.sources.versions import VersionedTable
from revmetrics.streaming.ledger_stream import MAX_BATCH_BYTES, read_ledger_stream

BALANCES = "date date, currency string, mrr bigint"


def merge_batch(previous: DataFrame, batch: DataFrame, calendar: Calendar) -> DataFrame:
    """New table version: previous balances plus the batch's running deltas.

    Days after the previous version's last one start from its last balance.
    ``mrr`` stays NULL for a day before the currency's first row.
    """
    day = local_day(F.col("local_event_timestamp"))
    last = max(filter(None, [calendar.last_end, batch.agg(F.max(day)).first()[0], previous.agg(F.max("date")).first()[0]]))
    days = Calendar("day", calendar.first_end, (last - calendar.first_end).days + 1)
    changes = bucket_changes(batch, days.index_of(day), ["currency"])
    delta = dense_balances(changes, ["currency"], days.n).select(
        "currency", days.end_of(F.col("p")).alias("date"), F.col("balance").alias("delta"))
    currencies = changes.select("currency").unionByName(previous.select("currency")).distinct()
    grid = currencies.select("currency", F.explode(F.sequence(F.lit(days.first_end), F.lit(last))).alias("date"))
    so_far = Window.partitionBy("currency").orderBy("date")
    merged = grid.join(delta, ["currency", "date"], "left").join(previous, ["currency", "date"], "left").withColumn(
        "mrr", F.last("mrr", ignorenulls=True).over(so_far))
    value = F.when(F.col("mrr").isNotNull() | F.col("delta").isNotNull(),
                   F.coalesce("mrr", F.lit(0)) + F.coalesce("delta", F.lit(0)))
    return merged.select("date", "currency", value.cast("long").alias("mrr"))


def maintain_daily_balances(spark: SparkSession, source_dir: str, table_dir: str,
                            checkpoint_dir: str, calendar: Calendar,
                            max_batch_bytes: int = MAX_BATCH_BYTES, wait: bool = True):
    """Merge every landed batch into the versioned balance table at ``table_dir``.

    ``calendar`` may move on between runs, but not begin earlier than before.
    """
    if calendar.n <= 0:
        raise ValueError("the balance window is empty")
    table = VersionedTable(spark, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.latest(before=batch_id + 1) == batch_id:
            return
        base = table.latest(before=batch_id)
        previous = spark.createDataFrame([], BALANCES) if base is None else table.read(BALANCES, base)
        batch = batch.select("local_event_timestamp", "currency", "mrr_change").persist()
        try:
            table.write(merge_batch(previous, batch, calendar), batch_id)
        finally:
            batch.unpersist()

    query = (read_ledger_stream(spark, source_dir, max_batch_bytes).writeStream
             .foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def read_daily_balances(spark: SparkSession, table_dir: str, calendar: Calendar) -> DataFrame:
    """The days of ``calendar`` in the newest committed version, as ``(date, currency, mrr)``."""
    return VersionedTable(spark, table_dir).read(BALANCES).where(
        F.col("date").between(F.lit(calendar.first_end), F.lit(calendar.last_end)))
