"""Shards that each match the mixture of sources: proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked, the rank is divided by
the rows of the source, and all rows are sorted by that fraction. Any stretch of the
order then holds every source in its share, so cutting it into equal runs gives shards of
the same mixture whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.ranks import placed_within


def interleaved_shards(documents: DataFrame, shards: int = 40, seed: int = 20240901) -> DataFrame:
    """doc_id, source, size, text_crc32, shard and slot of every row.

    `size` is the UTF-8 length of the text plus 16 bytes of framing; NULL texts have
    length 0. `slot` counts from 0 within a shard. Rows without a source form a stratum of
    their own, repeated rows take a slot each, and with fewer rows than shards some shards
    stay empty. Only narrow rows are sorted; texts are read once and never moved.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id", "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    ranked = placed_within(rows, "source", ["key", "doc_id"]).select(
        "doc_id", "source", "size", "text_crc32", "key",
        ((F.col("before") + 0.5) / F.col("total")).alias("fraction"), F.lit(0).alias("all"),
    )
    ordered = placed_within(ranked, "all", ["fraction", "key", "doc_id"])
    shard = F.expr(f"before * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("before") - first).cast("long").alias("slot"),
    )
