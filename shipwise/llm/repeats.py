"""Repeated passages, found by a depth-limited radix sort of all text positions.

Every position starts a window of 100 bytes. Windows are told apart by ever longer digits,
the coarsest first, and a window that shares its digit with no other is settled and goes no
further. The first digit is 50 bytes long: the stretch of least hash within the window.
Neighbouring windows mostly share it, so one row stands for all windows of a digit, a block
of about 25. Most digits stand in one block only; a first count tells which don't, and only their
blocks are compared. A block whose whole text is repeated is settled at once. Only where blocks agree
in their digit but not in their text does a second digit of 90 bytes make smaller blocks, told
apart in the same way, and only what they leave open is compared one by one, by full depth.
What is equal then is exactly the repeated windows.

Each pass keeps the first place of every group by a combining aggregate and tells a document
which of its own windows are first, so no task ever holds a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut
from shipwise.llm.bitmaps import bitmap_of, may_hold
from shipwise.llm.rolling import RollingHash
from shipwise.llm.text import whole_text

#: Bytes of text that are looked at together; longer texts are taken in steps of this size.
STEP = 1 << 20


@dataclass(frozen=True)
class RepeatSettings:
    window: int = 100
    digit: int = 50
    second_digit: int = 90


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """For each start the place of the least of `width` values, the leftmost of equal ones."""
    bits = np.uint64((1 << 22) - 1)
    key = (values & ~bits) | np.arange(len(values), dtype=np.uint64)
    best, done = key, 1
    while 2 * done <= width:
        best, done = np.minimum(best[: len(best) - done], best[done:]), 2 * done
    n = len(key) - width + 1
    return (np.minimum(best[:n], best[width - done : width - done + n]) & bits).astype(np.int64)


def _blocks_of(held: list[tuple[int, int, bytes]], settings: RepeatSettings) -> tuple[np.ndarray, ...]:
    sizes = np.array([len(part) for _, _, part in held])
    data = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
    digits = RollingHash(data).of_length(settings.digit)
    chosen = _least(digits, settings.window - settings.digit + 1)
    # windows that reach into the next text don't count
    ends = np.cumsum(sizes)
    part = np.repeat(np.arange(len(held)), sizes)[: len(chosen)]
    start = np.flatnonzero(np.arange(len(chosen)) + settings.window <= ends[part])
    part, chosen = part[start], chosen[start]
    new = np.ones(len(start), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (part[1:] != part[:-1])
    at = np.flatnonzero(new)
    shift = (np.array([s for _, s, _ in held]) - (ends - sizes))[part[at]]
    text = np.array([i for i, _, _ in held])[part[at]]
    last = np.append(at[1:], len(start)) - 1
    return text, digits[chosen[at]].view(np.int64), start[at] + shift, start[last] + shift


def blocks(texts: list[bytes], settings: RepeatSettings) -> tuple[np.ndarray, ...]:
    """The blocks of several texts: text, digit, and the first and last start of their windows."""
    found, held, size = [tuple(np.zeros(0, np.int64) for _ in range(4))], [], 0
    for i, text in enumerate(texts):
        for s in range(0, len(text) - settings.window + 1, STEP):
            held.append((i, s, text[s : s + STEP + settings.window - 1]))
            size += len(held[-1][2])
            if size >= STEP:
                found.append(_blocks_of(held, settings))
                held, size = [], 0
    if held:
        found.append(_blocks_of(held, settings))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _places(batch, column: str) -> np.ndarray:
    """Lists of starts in a batch as text * 2**40 + start."""
    import pyarrow.compute as pc

    lists = batch.column(column)
    rows = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    return (rows << 40) + lists.flatten().to_numpy()


def _bytes(batch, column: str = "text") -> list[bytes]:
    import pyarrow as pa

    return batch.column(column).cast(pa.binary()).to_pylist()


def _shared_digits(docs: DataFrame, settings: RepeatSettings) -> Broadcast:
    """A bitmap of the digits that more than one block has."""
    def digits(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(blocks(_bytes(batch), settings)[1])], ["digit"])

    often = docs.select("text").mapInArrow(digits, "digit long").groupBy("digit").count().where("count > 1")
    return docs.sparkSession.sparkContext.broadcast(bitmap_of(often.select("digit"), lambda digit: digit))


def _shared_blocks(texts: list[bytes], settings: RepeatSettings, shared: Broadcast) -> tuple[np.ndarray, ...]:
    """The blocks whose digit may stand elsewhere too; all windows of the others are new."""
    found = blocks(texts, settings)
    kept = may_hold(shared.value, found[1].view(np.uint64))
    return tuple(column[kept] for column in found)


def _undecided(batch, texts: list[bytes], settings: RepeatSettings, shared: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Windows that the first digit doesn't settle, and windows known as repeats."""
    text, _, first, last = _shared_blocks(texts, settings, shared)
    place = (text << 40) + first

    def spread(which: np.ndarray) -> np.ndarray:
        n = (last - first + 1)[which]
        return np.repeat(place[which] - np.cumsum(n) + n, n) + np.arange(n.sum())

    return spread(np.isin(place, _places(batch, "open"))), spread(~np.isin(place, _places(batch, "firsts")))


def _parts(batch, texts: list[bytes], settings: RepeatSettings, shared: Broadcast) -> tuple:
    """As `_undecided`, with the blocks of the second digit and the one that each undecided window is in."""
    place, repeats = _undecided(batch, texts, settings, shared)
    found = blocks(texts, replace(settings, digit=settings.second_digit))
    return place, repeats, found, np.searchsorted((found[0] << 40) + found[2], place, side="right") - 1


def _still_undecided(batch, texts: list[bytes], settings: RepeatSettings, shared: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Windows that neither digit settles, and windows known as repeats."""
    place, repeats, (text, _, first, _), own = _parts(batch, texts, settings, shared)
    part = ((text << 40) + first)[own]
    again = place[~np.isin(part, _places(batch, "part_firsts"))]
    return place[np.isin(part, _places(batch, "part_open"))], np.concatenate([repeats, again])


def _block_rows(batch, texts: list[bytes], found: tuple[np.ndarray, ...], settings: RepeatSettings):
    """Rows for blocks, each with a hash of its whole text."""
    import xxhash

    text, digit, first, last = found
    whole = np.fromiter(
        (xxhash.xxh3_64_intdigest(texts[t][a : b + settings.window])
         for t, a, b in zip(text.tolist(), first.tolist(), last.tolist(), strict=True)),
        np.uint64, len(text)).view(np.int64)
    return _rows(batch, text, first, digit, whole)


def _rows(batch, text: np.ndarray, start: np.ndarray, digit: np.ndarray, whole: np.ndarray):
    """One row for the first place of every (digit, whole) in each text; starts rise within a text."""
    import pyarrow as pa

    order = np.lexsort((start, text, whole, digit))
    same = [np.diff(x[order]) == 0 for x in (digit, whole, text)]
    kept = order[np.append(True, ~np.logical_and.reduce(same))[: len(order)]]
    return pa.RecordBatch.from_arrays(
        [pa.array(digit[kept]), pa.array(whole[kept]), batch.column("doc_id").take(pa.array(text[kept])),
         pa.array(start[kept].astype(np.int32))], ["digit", "whole", "doc_id", "start"])


_ROWS = "digit long, whole long, doc_id long, start int"


def _first_places(rows: DataFrame) -> DataFrame:
    # a text holds each group once, so the least doc_id tells the first place
    least = F.coalesce("doc_id", F.lit(-(2**63)))
    return rows.groupBy("digit", "whole").agg(F.min(least).alias("doc_id"), F.min_by("start", least).alias("start"))


def _marks(rows: DataFrame, firsts_name: str, open_name: str) -> DataFrame:
    """Per document the blocks whose text is new there, and those of them that are still open."""
    firsts = _first_places(rows)
    alone = firsts.groupBy("digit").agg(
        F.count("*").alias("n"), F.first("doc_id").alias("doc_id"), F.first("start").alias("start")).where("n = 1")
    marks = firsts.select("doc_id", "start", F.lit(False).alias("alone")).union(
        alone.select("doc_id", "start", F.lit(True)))
    starts = marks.groupBy("doc_id").agg(F.collect_list(F.when(~F.col("alone"), F.col("start"))).alias("firsts"),
                                         F.collect_list(F.when(F.col("alone"), F.col("start"))).alias("alone"))
    return starts.select(F.col("doc_id").alias("marked"), F.col("firsts").alias(firsts_name),
                         F.array_except("firsts", "alone").alias(open_name))


def _mark_blocks(docs: DataFrame, settings: RepeatSettings, shared: Broadcast) -> DataFrame:
    def digits(batches: Iterator) -> Iterator:
        for batch in batches:
            texts = _bytes(batch)
            yield _block_rows(batch, texts, _shared_blocks(texts, settings, shared), settings)

    return cut(_marks(docs.mapInArrow(digits, _ROWS), "firsts", "open"))


def _mark_parts(marked: DataFrame, settings: RepeatSettings, shared: Broadcast) -> DataFrame:
    """As `_mark_blocks`, for the smaller blocks that hold windows of open ones."""
    def parts(batches: Iterator) -> Iterator:
        for batch in batches:
            texts = _bytes(batch)
            _, _, found, own = _parts(batch, texts, settings, shared)
            used = np.unique(own)
            yield _block_rows(batch, texts, tuple(column[used] for column in found), settings)

    return _marks(marked.mapInArrow(parts, _ROWS), "part_firsts", "part_open")


def _with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    return docs.join(marks, F.coalesce("doc_id", F.lit(-(2**63))) == F.col("marked"), "left").drop("marked")


def _mark_windows(marked: DataFrame, settings: RepeatSettings, shared: Broadcast) -> DataFrame:
    """Per document the windows of open parts that are new there."""
    def windows(batches: Iterator) -> Iterator:
        import xxhash

        for batch in batches:
            texts = _bytes(batch)
            place, _ = _still_undecided(batch, texts, settings, shared)
            text, start = place >> 40, place & ((1 << 40) - 1)
            hashes = np.frombuffer(b"".join(
                xxhash.xxh3_128_digest(texts[t][s : s + settings.window])
                for t, s in zip(text.tolist(), start.tolist(), strict=True)), np.int64).reshape(-1, 2)
            # 96 bits tell windows apart
            yield _rows(batch, text, start, hashes[:, 0], hashes[:, 1] & 0xFFFFFFFF)

    return _first_places(marked.mapInArrow(windows, _ROWS)).groupBy("doc_id").agg(
        F.collect_list("start").alias("windows")).withColumnRenamed("doc_id", "marked")


def repeated_spans(documents: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """doc_id, text as bytes, and `spans`: the stretches that repeat an earlier passage.

    A byte is in a span if a string of `window` bytes that covers it also starts earlier: in
    a document of smaller doc_id, or further left in the same one. Spans are structs of start
    and end (exclusive), in order, and never touch. The first copy of a passage has no span.

    NULL texts count as empty; texts below `window` bytes have no spans. Rows that repeat a
    doc_id and its text are one document and get the same spans; if only the doc_id is
    repeated, a passage at the same start of both texts counts as first in both. Rows without
    a doc_id come before all others and count as one document. An empty table gives none. Other columns are ignored.
    """
    docs = documents.select("doc_id", whole_text().alias("text"))

    shared = _shared_digits(docs, settings)
    # all uses of `marked` are in one plan, so that the texts are moved once
    marked = _with_marks(docs, _mark_blocks(docs, settings, shared))
    marked = _with_marks(marked, _mark_parts(marked.where(F.size("open") > 0), settings, shared))
    judged = _with_marks(marked, _mark_windows(marked.where(F.size("part_open") > 0), settings, shared))

    def spans(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts = _bytes(batch)
            place, repeats = _still_undecided(batch, texts, settings, shared)
            again = np.sort(np.concatenate([repeats, place[~np.isin(place, _places(batch, "windows"))]]))
            # windows that overlap or touch make one span
            apart = np.flatnonzero(np.diff(again) > settings.window) + 1
            start = again[np.append(0, apart)] if len(again) else again
            end = again[np.append(apart, len(again)) - 1] + settings.window if len(again) else again
            ends = np.searchsorted(start >> 40, np.arange(batch.num_rows + 1)).astype(np.int32)
            low = (1 << 40) - 1
            pairs = pa.StructArray.from_arrays([pa.array(start & low), pa.array(end & low)], ["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pairs)],
                ["doc_id", "text", "spans"])

    return judged.mapInArrow(spans, "doc_id long, text binary, spans array<struct<start: long, end: long>>")


def drop_repeats(documents: DataFrame, settings: RepeatSettings = RepeatSettings()) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and `kept`, the text's bytes without its repeated spans.

    See `repeated_spans` for what counts as one. `kept` is binary, since a span may end
    within a character.
    """
    found = repeated_spans(documents, settings)
    # the stretches between spans, and the one after the last
    keep_from = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    keep_to = F.concat(F.col("spans.start"), F.array(F.length("text").cast("long")))
    parts = F.transform(F.arrays_zip(keep_from.alias("a"), keep_to.alias("b")), lambda p: F.substring(
        F.col("text"), (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.aggregate(parts, F.lit(b""), lambda out, part: F.concat(out, part)).alias("kept"))
