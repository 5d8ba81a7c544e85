"""Mixing sources to target weights in fixed-length blocks.

The words of each source are laid end to end and cut into blocks of equal length. Output
shards draw their blocks from the sources at random in the target shares: every source
gets the number of slots its target calls for, and a pseudorandom permutation deals all
slots to shards, which is a multinomial draw for each shard under fixed totals. The n-th
slot of a source takes the n-th block of a pseudorandom order of its blocks, starting a
new order when all are used, so no block is used twice more than another before its time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut
from shipwise.llm.ranks import permuted, placed_within
from shipwise.llm.text import whole_text, words


@dataclass(frozen=True)
class Mixture:
    """Weights go to the sources in code point order, again from the start when used up."""

    weights: Sequence[float] = (5, 2, 1)
    #: No source gives more than this many times its own size.
    max_repeats: int = 3
    block_words: int = 128
    shard_blocks: int = 4096
    seed: int = 20240901


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: int) -> list[float]:
    """Split the sum of `sizes` by weight, none above `max_repeats` times its own size.

    What a capped source can't take goes to the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, weight = float(sum(sizes)), float(sum(weights))
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(float(max_repeats * sizes[i]), left * weights[i] / weight if weight else 0.0)
        left, weight = left - targets[i], weight - weights[i]
    return targets


def _sources(placed: DataFrame, mixture: Mixture) -> DataFrame:
    """One row a source: its number, size, target, blocks and slots."""
    # a mixture names its sources, so their list is short
    rows = placed.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    weights = [mixture.weights[i % len(mixture.weights)] for i in range(len(rows))]
    targets = target_sizes([r["size"] for r in rows], weights, mixture.max_repeats)
    out, first = [], 0
    for i, (r, target) in enumerate(zip(rows, targets, strict=True)):
        blocks = -(-r["size"] // mixture.block_words)
        slots = min(round(target * blocks / r["size"]), mixture.max_repeats * blocks) if blocks else 0
        out.append((i, r.source, r["size"], target, blocks, slots, first))
        first += slots
    schema = ("number int, source string, source_size long, target double, blocks long, "
              "slots long, first_slot long")
    return placed.sparkSession.createDataFrame(out, schema).withColumn("all_slots", F.lit(first))


def draw_blocks(sources: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """shard, slot, number (of the source) and block, one row for each slot of the mix."""
    step = 10_000
    runs = sources.where("slots > 0").withColumn(
        "run", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {step}"))))
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = runs.repartition(tasks, "number", "run")
    slots = runs.withColumn("nth", F.explode(F.sequence(
        F.col("run") * step, F.least((F.col("run") + 1) * step, F.col("slots")) - 1)))
    place = permuted(F.col("first_slot") + F.col("nth"), F.col("all_slots"), F.lit(mixture.seed))
    order = F.expr("nth div blocks")
    block = permuted(F.col("nth") % F.col("blocks"), F.col("blocks"), F.lit(mixture.seed), F.col("number"), order)
    return slots.select(
        "number", block.alias("block"), place.alias("place")
    ).selectExpr(f"place div {mixture.shard_blocks} AS shard", f"place % {mixture.shard_blocks} AS slot",
                 "number", "block")


def words_taken(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """doc_id, source, size, source_size, target, taken and first_shard: what the mix takes of each row.

    `taken` counts words as often as they are taken, over all shards that drew a block with
    them; `first_shard` is the first of these, NULL if there is none. Sizes are in words; NULL and empty
    texts have none and give none. Rows without a source form the last source, repeated
    rows are laid out one after the other, and the same input gives the same mix. A target
    is met to about half a block.
    """
    size = F.size(words(whole_text())).cast("long")
    sized = documents.select("doc_id", "source", size.alias("size"))
    sized = sized.withColumn("key", F.xxhash64(F.lit(mixture.seed), "doc_id", "size"))
    placed = cut(placed_within(sized, "source", ["key", "doc_id", "size"], "size").drop("total", "key"))
    sources = _sources(placed, mixture)
    rows = placed.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    uses = draw_blocks(sources, mixture).groupBy("number", "block").agg(
        F.count("*").alias("uses"), F.min("shard").alias("shard"))
    b = mixture.block_words
    parts = rows.where("size > 0").select(
        "number", "before", "size",
        F.explode(F.expr(f"sequence(before div {b}, (before + size - 1) div {b})")).alias("block"))
    overlap = F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * b) - F.greatest(
        F.col("before"), F.col("block") * b)
    # Spark can't foresee how many slots the short list of sources grows into
    taken = parts.join(uses.hint("merge"), ["number", "block"]).groupBy("number", "before").agg(
        F.sum(overlap * F.col("uses")).alias("taken"), F.min("shard").alias("shard"))
    # a place holds one row with words; rows without words may share it and take nothing
    return rows.join(taken, ["number", "before"], "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"),
        F.when(F.col("size") > 0, F.col("shard")).alias("first_shard"))


def mix_documents(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """`documents` with each row as often as the mix takes it, at most three times by default.

    Whole documents stand for their blocks: a document of which the mix takes 1.4 times its
    words comes once or, by a hash of its id, twice, so that sources keep their shares on
    average. Rows without words are left out, as a mix takes nothing of them.
    """
    rate = words_taken(documents, mixture).where("taken > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        (F.sum("taken") / F.sum("size")).alias("_rate"))
    share = F.pmod(F.xxhash64(F.lit(mixture.seed), "_id"), F.lit(1 << 20)) / (1 << 20)
    times = rate.select("_id", F.floor(F.col("_rate") + share).cast("int").alias("_times")).where("_times > 0")
    rows = documents.select(F.struct("*").alias("_row"))
    joined = rows.join(times, F.col("_row.doc_id").eqNullSafe(F.col("_id")))
    return joined.select("_row", F.explode(F.sequence(F.lit(1), "_times"))).select("_row.*")
