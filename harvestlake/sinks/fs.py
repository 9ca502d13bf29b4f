"""Folder checks through the Hadoop file system that serves a path (local, HDFS, S3, ...)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs_and_path(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write into ``path`` finished (it holds a ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
