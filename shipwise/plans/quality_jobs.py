"""Runnable data-quality jobs: table validation, reference orphans and line quarantine.

Validation and quarantine also write what they decide: accepted rows (one copy
of each repeated row) and held-back rows with the rule they failed, under the
shared folder, so later jobs can read trusted inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.functions.lineage import cut_step
from shipwise.operators import quality
from shipwise.sources import sinks
from shipwise.sources.tables import TABLE_SCHEMAS, Warehouse


def raw_table_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write accepted and quarantined rows of every input table, then return the rule counts.

    Each table's distinct rows with their copy counts are written once and
    read back by both the split and the counts. So are its conflicting keys: as they
    are few, they are sent to the rows, and each table is shuffled once.
    """
    from functools import reduce

    wh = Warehouse(spark, root)
    out = out or sinks.table_for(spark, "validated", root)
    checks = []
    for name in TABLE_SCHEMAS:
        sinks.write_table(quality.row_variants(wh[name]), f"{out}/variants/{name}")
        variants = spark.read.parquet(f"{out}/variants/{name}")
        shared = quality.conflicting_keys(name, variants)
        shared = shared if shared is None else cut_step(shared)
        accepted, held = quality.split_accepted(name, wh[name], variants, shared)
        sinks.write_table(accepted, f"{out}/accepted/{name}")
        sinks.write_table(held, f"{out}/quarantine/{name}")
        checks.append(quality.table_checks(name, wh[name], variants, shared))
    return reduce(DataFrame.unionByName, checks)


def referential_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_orphans(Warehouse(spark, root))


def order_line_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write held-back lines and the clean line table, then return the held-back lines."""
    wh = Warehouse(spark, root)
    out = out or sinks.table_for(spark, "order_lines", root)
    sinks.write_table(quality.order_line_quarantine(wh), f"{out}/quarantine")
    sinks.write_table(quality.clean_order_lines(wh), f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")
