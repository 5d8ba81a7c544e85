"""Packing token sequences by non-negative least squares.

Documents are cut into pieces of at most one window. A histogram of piece lengths, in bins
of a 128th of the window, says how many pieces of each length there are. All ways to fill
a window with up to three lengths are listed, and non-negative least squares finds how
often to repeat each so that together they use up the histogram. The repeats are rounded
down, and what is left is packed greedily, longest pieces first. Only the histogram
reaches the driver; pieces find their sequence by their rank within their length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut
from shipwise.llm.ranks import placed_within

BINS = 128


def fillings(bins: int = BINS) -> list[tuple[int, ...]]:
    """Every way to fill `bins` with one, two or three lengths, longest first."""
    out = [(bins,)]
    out += [(a, bins - a) for a in range(bins - 1, 0, -1) if a >= bins - a]
    out += [(a, b, bins - a - b) for a in range(bins - 2, 0, -1)
            for b in range(min(a, bins - a - 1), 0, -1) if b >= bins - a - b]
    return out


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, max_steps: int = 600) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson.

    Works on the normal equations, with a trace of damping for columns that depend on others.
    """
    gram, right = a.T @ a, a.T @ b
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    scale = max(1.0, float(np.abs(right).max(initial=0.0)))
    for _ in range(max_steps):
        gain = np.where(free, -np.inf, right - gram[:, free] @ x[free])
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * scale:
            break
        free[best] = True
        while True:
            own = np.flatnonzero(free)
            part = gram[np.ix_(own, own)] + 1e-9 * np.eye(len(own))
            trial = np.zeros_like(x)
            trial[own] = np.linalg.solve(part, right[own])
            below = free & (trial <= 0)
            if not below.any():
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x = np.maximum(x + step * (trial - x), 0.0)
            x[below & (x <= 1e-12 * scale)] = 0.0
            free &= x > 0
        x = trial
    return x


def packing_plan(histogram: Sequence[int]) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often to repeat each, so that every piece has its place.

    `histogram[i]` counts the pieces of length i + 1 bins.
    """
    bins = len(histogram)
    left = np.array(histogram, dtype=np.int64)
    ways = fillings(bins)
    uses = np.zeros((bins, len(ways)))
    for j, way in enumerate(ways):
        for length in way:
            uses[length - 1, j] += 1
    repeats = non_negative_least_squares(uses, left.astype(float))
    plan = []
    for j in np.argsort(-repeats):
        need = uses[:, j].astype(np.int64)
        times = int(min(np.floor(repeats[j] + 1e-6), (left[need > 0] // need[need > 0]).min()))
        if times > 0:
            plan.append((ways[j], times))
            left -= times * need
    while left.any():
        way, room, rest = [], bins, left.copy()
        while room and rest[:room].any():
            length = int(np.flatnonzero(rest[:room]).max()) + 1
            way.append(length)
            rest[length - 1] -= 1
            room -= length
        need = left - rest
        times = int((left[need > 0] // need[need > 0]).min())
        plan.append((tuple(way), times))
        left -= times * need
    return plan


def token_pieces(documents: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by `end_id`, in pieces of at most `window`.

    Gives doc_id, start, length, doc_tokens, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers, for a loader to check) and, if asked for, `ids`. A NULL text
    counts as empty and has the end id alone.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long"

    def cut_up(batches: Iterator) -> Iterator:
        import zlib

        import pyarrow as pa

        from shipwise.llm.tokens import word_end_tokenizer

        tokens = word_end_tokenizer(tokenizer)
        names = [c.split()[0] for c in schema.split(", ")] + ["ids"] * with_ids
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            rows = []
            for doc_id, own in zip(ids, tokens.encode([t or "" for t in texts]), strict=True):
                own = np.append(own, end_id).astype("<u4")
                for start in range(0, len(own), window):
                    piece = own[start : start + window]
                    row = (doc_id, start, len(piece), len(own), zlib.crc32(piece.tobytes()))
                    rows.append((*row, piece.astype(np.int32)) if with_ids else row)
            if rows:
                types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select("doc_id", "text").mapInArrow(cut_up, schema + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to `window` tokens.

    Pieces of a sequence follow each other without gaps from offset 0 and hold `window`
    tokens at most. Ranks are taken over (length, doc_id, start) in ranges, so a length that
    a third of all pieces share is no burden. An empty table stays empty.
    """
    width = window // BINS
    binned = pieces.withColumn("bin", F.expr(f"CAST((length + {width - 1}) div {width} AS INT)"))
    # Spark reads rows twice to sort them in ranges; texts are split into tokens once
    ranked = placed_within(cut(binned), "bin", ["doc_id", "start"]).drop("total")
    counts = dict(ranked.groupBy("bin").count().collect())  # at most 128 rows
    openings, sequences, seen = [], 0, [0] * (BINS + 1)
    for way, times in packing_plan([counts.get(i + 1, 0) for i in range(BINS)]):
        for place, length in enumerate(way):
            openings.append((length, seen[length], seen[length] + times, sequences, place))
            seen[length] += times
        sequences += times
    schema = "bin int, from_rank long, to_rank long, first_sequence long, place int"
    # at most a few rows for each of the 128 lengths, whatever the size of the corpus
    opened = F.broadcast(pieces.sparkSession.createDataFrame(openings, schema))
    fits = (ranked.bin == opened.bin) & (ranked.before >= opened.from_rank) & (ranked.before < opened.to_rank)
    seated = ranked.join(opened, fits).withColumn(
        "sequence_id", F.col("first_sequence") + F.col("before") - F.col("from_rank"))
    earlier = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return seated.select(
        *pieces.columns, "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long").alias("offset"))


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 2048) -> DataFrame:
    """Every document's pieces with their place in sequences of at most `window` tokens."""
    return pack(token_pieces(documents, tokenizer, window), window)
