"""Cutting long lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shipwise.sources.sinks import fresh_path, shared_folder


def cut(df: DataFrame) -> DataFrame:
    """Materialise `df` as a reliable checkpoint in the shared folder.

    The plan above the checkpoint is dropped, so a lost executor recomputes
    from the checkpoint files instead of from the start, and an iterative job's
    plan does not grow with each step.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_step(df: DataFrame) -> DataFrame:
    """As `cut`, for one step of a loop whose result the next step starts from.

    A checkpoint keeps Spark's estimate of its size. In a loop that joins, each step multiplies
    the estimates of the last, and after a few steps planning takes longer than the work. A
    written table has its real size.
    """
    path = fresh_path(df.sparkSession, "steps", "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
