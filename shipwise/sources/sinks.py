"""Where jobs keep their tables, and how they write them.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`,
so every executor sees the same files and a lost executor loses nothing that a
later stage needs. Dated outputs are kept by date: a rerun for a date replaces that
date and no other, also when it finds no rows. Each write adds a complete new
version of its date, which counts once it has committed, so a rerun that fails
leaves the old rows in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.sources import snapshots


class SharedFolderMissing(RuntimeError):
    """The session names no shared folder for job tables and checkpoints."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, read from `spark.checkpoint.dir`."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise SharedFolderMissing("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for one job's table or checkpoint."""
    return "/".join([shared_folder(spark), "shipwise", *parts])


def source_key(root: str) -> str:
    """A folder name that tells input folders apart (last path part plus a short hash)."""
    import hashlib
    import re

    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", root.rstrip("/").rsplit("/", 1)[-1]) or "root"
    return f"{tail}-{hashlib.sha1(root.encode()).hexdigest()[:8]}"


def table_for(spark: SparkSession, name: str, root: str) -> str:
    """The default location of job table `name` built from the input folder `root`."""
    return job_path(spark, source_key(root), name)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per run)."""
    return job_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def date_key(as_of: datetime | date) -> str:
    return as_of.strftime("%Y-%m-%d")


def date_path(path: str, column: str, day: datetime | date) -> str:
    return f"{path}/{column}={date_key(day)}"


def write_dated(df: DataFrame, path: str, column: str, day: datetime | date) -> None:
    """Write `df` as the date `day` of the table at `path`, in place of that date's rows.

    A rerun that finds no rows leaves none; one that fails leaves the old ones.
    """
    snapshots.write_next(df, date_path(path, column, day))


def write_partitions(df: DataFrame, path: str, column: str, days: Sequence[datetime | date]) -> None:
    """Write `df`, which holds several dates in `column`, in place of the given dates' rows.

    The rows of all dates are computed once and stored aside before any date is replaced, so
    a fault in the computation leaves every date as it was. Dates without rows end up empty.
    """
    spark = df.sparkSession
    aside = fresh_path(spark, "aside", column)
    df.withColumn("_day", F.col(column).cast("string")).write.partitionBy("_day").parquet(aside)
    schema = T.StructType([*df.schema.fields, T.StructField("_day", T.StringType())])
    rows = spark.read.schema(schema).parquet(aside)
    for day in days:
        write_dated(rows.where(F.col("_day") == date_key(day)).drop("_day", column), path, column, day)


def read_dated(spark: SparkSession, path: str, column: str, day: datetime | date) -> DataFrame:
    """One date of a dated table, as its last complete write left it."""
    table = date_path(path, column, day)
    return spark.read.parquet(snapshots.version_path(table, snapshots.committed_versions(spark, table)[-1]))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at `path` with `df`."""
    df.write.mode("overwrite").format(fmt).save(path)
