"""Ranks and permutations over whole tables, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions.running import global_running_sum


def placed_within(df: DataFrame, group: str, order: Sequence[str], value: str | None = None) -> DataFrame:
    """Add `before`, the sum of `value` over earlier rows of the same `group`, and `total`.

    Without `value` rows are counted, so `before` is the rank from 0. The table is sorted
    by group and order in ranges, so a group of any size spreads over many tasks, and the
    sums of a group follow from the sums over the table. Rows without a group form one.
    Equal rows take neighbouring places in any order. Keep `df` narrow: it is checkpointed.
    """
    df = df.withColumn("_value", F.col(value).cast("long") if value else F.lit(1).cast("long"))
    columns = [F.col(c) for c in (group, *order)]
    placed = global_running_sum(df, columns, "_value", "_through").withColumn(
        "_before", F.col("_through") - F.col("_value"))
    groups = placed.groupBy(F.col(group).alias("_group")).agg(
        F.min("_before").alias("_first"), F.sum("_value").alias("total"))
    return (
        placed.join(groups, F.col(group).eqNullSafe(F.col("_group")))
        .withColumn("before", F.col("_before") - F.col("_first"))
        .drop("_value", "_through", "_before", "_group", "_first")
    )


def permuted(index: Column, size: Column, *seed: Column, rounds: int = 24) -> Column:
    """The place of `index` in a pseudorandom permutation of 0 to `size` - 1.

    Swap-or-not shuffle: each round pairs every index with another and swaps the pair or
    leaves it by a hashed bit. Works for any size without a table of it.
    """
    def step(x: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(*seed, r), size) - x
        partner = F.when(partner < 0, partner + size).otherwise(partner)
        swap = F.xxhash64(*seed, r, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.array(*(F.lit(r) for r in range(rounds))), index.cast("long"), step)
