"""Tables kept as numbered snapshots: each change writes a complete new version.

A version folder counts only once its write has committed (its `_SUCCESS`
marker exists), so a stopped write leaves the previous version in force, and
readers never see a partial table. Older versions stay readable for audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of `table` whose writes have committed, in increasing order."""
    root, fs = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{VERSION_PREFIX}{version:010d}"


def read_latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of `table` (empty with `schema` when there is none)."""
    versions = committed_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, versions[-1]))


def write_next(df: DataFrame, table: str) -> int:
    """Write `df` as the next version of `table` and return its number."""
    versions = committed_versions(df.sparkSession, table)
    nxt = (versions[-1] + 1) if versions else 1
    df.write.mode("overwrite").parquet(version_path(table, nxt))
    return nxt
