"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the revenue jobs are tuned for. Adaptive execution coalesces the
# small shuffles of aggregated series, splits skewed join partitions and turns
# joins into broadcasts only after measuring the real size of a side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "revmetrics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` is only for local runs; on a cluster leave it to spark-submit.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Shared folder for intermediate tables and job outputs.

    An explicit path wins. Otherwise the folder named by the session's
    ``spark.checkpoint.dir`` is used (or, where that is unset, the folder
    given to ``SparkContext.setCheckpointDir``), so every executor and a
    restarted driver see the same files.
    """
    if explicit:
        return explicit.rstrip("/")
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getCheckpointDir())
    if not configured:
        raise RuntimeError(
            "no work folder: pass a path or set spark.checkpoint.dir to a shared folder")
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the session's work folder."""
    folder = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unused folder path under the work folder for one run's output."""
    return f"{work_dir(spark, base)}/{name}-{uuid.uuid4().hex[:12]}"
