"""Small file-system helpers through Spark's Hadoop file system layer.

They work for any path Spark can read (local, HDFS, object stores), so job
state such as committed versions is found the same way on every cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself."""
    fs, hpath = _fs_and_path(spark, folder)
    fs.delete(hpath, True)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Make ``folder`` count as finished, by adding the marker that ``is_committed`` looks for."""
    fs, hpath = _fs_and_path(spark, f"{folder.rstrip('/')}/_SUCCESS")
    fs.create(hpath, True).close()
