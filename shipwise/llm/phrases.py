"""Phrases whose words keep company more often than chance, from an FM-index per shard.

Each task hangs the words of its texts into an FM-index: the suffixes of all pieces, ordered as
deep as phrases need, and the word before each (the Burrows-Wheeler transform). A word's suffixes form an interval.
Extending an interval to the left by the words before it counts all pairs; extending a pair
to the right by the words that follow counts all triples. Spark sums the counts of the shards.

Pairs are counted first. Triples are then extended only from pairs that are frequent over all
shards, as told by a bitmap of fixed size: an error there costs a row, never a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut
from shipwise.llm.bitmaps import bitmap_of, may_hold
from shipwise.llm.rolling import hash_stretches, mixed
from shipwise.llm.text import whole_text

#: Bytes of text in one shard's index; a longer text has a shard of its own.
SHARD = 1 << 20
#: Texts of a batch that are taken out of it together.
SLICE = 256
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_BLANK = _BREAK | np.isin(np.arange(256), [9, 32])


@dataclass(frozen=True)
class PhraseSettings:
    min_count: int = 10
    #: A phrase goes if a longer one holds it in at least this share of its places.
    covered_percent: int = 50
    top: int = 2000


class ShardIndex:
    """An FM-index over the words of some texts; phrases don't cross pieces.

    Words are numbered from `breaks`; smaller numbers are the ends of pieces, each its own.
    """

    def __init__(self, texts: list[bytes], langs: np.ndarray):
        self.data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        blank = _BLANK[self.data]
        edge = np.flatnonzero(np.diff(blank.astype(np.int8), prepend=1))
        self.start, self.end = edge[::2], edge[1::2]
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.start, side="right")
        # a word's number mixes in its language, so each language is counted on its own
        self.owner = owner
        names = mixed(hash_stretches(self.data, self.start, self.end) ^ langs[owner])
        self.names, self.at, word = np.unique(names, return_index=True, return_inverse=True)
        piece = np.searchsorted(np.flatnonzero(_BREAK[self.data]), self.start)
        last = np.append(piece[1:] != piece[:-1], True) if len(piece) else np.zeros(0, bool)
        self.breaks = int(last.sum())
        text = np.empty(len(word) + self.breaks, np.int64)
        place = np.arange(len(word)) + np.cumsum(last) - last
        text[place] = word + self.breaks
        text[place[last] + 1] = np.arange(self.breaks)
        self.text = text
        # pairs are the longest phrases with an interval, so the order needs two words of a suffix only
        self.order = np.argsort(text * len(text) + np.append(text[1:], 0)) if len(text) else text
        self.first = text[self.order]
        self.before = text[self.order - 1]  # the transform; before the first word stands the last end
        self._by_word = np.sort(self.before * (len(text) + 1) + np.arange(len(text)))

    def _rank(self, word: np.ndarray, until: np.ndarray) -> np.ndarray:
        """How often each word stands in the transform before a place."""
        size = len(self.text) + 1
        return np.searchsorted(self._by_word, word * size + until) - np.searchsorted(self._by_word, word * size)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all words: their first places and sizes."""
        low = np.searchsorted(self.first, np.arange(len(self.names)) + self.breaks)
        return low, np.diff(np.append(low, len(self.text)))

    def extend_left(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """For every interval and word before it: interval, word, and the new interval."""
        own = np.repeat(np.arange(len(low)), size)
        place = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        word = self.before[place]
        inner = word >= self.breaks
        pair, count = np.unique(own[inner] * (len(self.text) + 1) + word[inner], return_counts=True)
        own, word = pair // (len(self.text) + 1), pair % (len(self.text) + 1)
        return own, word, np.searchsorted(self.first, word) + self._rank(word, low[own]), count

    def extend_right(self, low: np.ndarray, size: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """For every interval of phrases of `length` and word after it: interval, word, count."""
        own = np.repeat(np.arange(len(low)), size)
        place = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        word = self.text[self.order[place] + length]
        inner = word >= self.breaks
        triple, count = np.unique(own[inner] * (len(self.text) + 1) + word[inner], return_counts=True)
        return triple // (len(self.text) + 1), triple % (len(self.text) + 1), count


def _shards(batches: Iterator) -> Iterator[tuple[ShardIndex, list]]:
    """Indexes over the texts of a task, with the language of every text."""
    import pyarrow as pa
    import xxhash

    def index() -> tuple[ShardIndex, list]:
        seeds = {lang: xxhash.xxh3_64_intdigest(lang.encode()) for lang in set(langs)}
        return ShardIndex(texts, np.array([seeds[lang] for lang in langs], np.uint64)), langs

    texts, langs, size = [], [], 0
    slices = (batch.slice(i, SLICE) for batch in batches for i in range(0, batch.num_rows, SLICE))
    for batch in slices:
        for text, lang in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                              batch.column("lang").to_pylist(), strict=True):
            texts.append(text)
            langs.append(lang)
            size += len(text)
            if size >= SHARD:
                yield index()
                texts, langs, size = [], [], 0
    if texts:
        yield index()


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a ^ mixed(b)


def _pair_counts(texts: DataFrame) -> DataFrame:
    """a, b and n: how often word b follows word a; b is 0 for a word's own count."""
    def rows(found: tuple[ShardIndex, list]):
        import pyarrow as pa

        shard, _ = found
        low, size = shard.words()
        last, first, _, pairs = shard.extend_left(low, size)
        names = shard.names.view(np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array(np.append(names, names[first - shard.breaks])),
            pa.array(np.append(np.zeros(len(names), np.int64), names[last])),
            pa.array(np.append(size, pairs))], ["a", "b", "n"])

    def count(batches: Iterator) -> Iterator:
        # an index is gone before the next one is built
        return map(rows, _shards(batches))

    return texts.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _triple_counts(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Three kinds of rows: a, b, c and n; a with its word and lang; lang with its words n."""
    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap_of(frequent.select("a", "b"), _pair))

    def rows(found: tuple[ShardIndex, list]) -> list:
        import pyarrow as pa

        shard, langs = found
        names, n = shard.names, shard.breaks
        last, first, low, size = shard.extend_left(*shard.words())
        kept = may_hold(bitmap.value, _pair(names[first - n], names[last]))
        last, first, low, size = last[kept], first[kept] - n, low[kept], size[kept]
        pair, after, triples = shard.extend_right(low, size, 2)
        after -= n
        kept = may_hold(bitmap.value, _pair(names[last[pair]], names[after]))
        pair, after, triples = pair[kept], after[kept], triples[kept]
        used = np.union1d(first, last)
        at, data = shard.at[used], shard.data.tobytes()
        spelled = [data[a:b].decode() for a, b in zip(shard.start[at].tolist(), shard.end[at].tolist(), strict=True)]
        own = [langs[i] for i in shard.owner[at].tolist()]
        totals: dict[str, int] = {}
        for i, words in enumerate(np.bincount(shard.owner, minlength=len(langs)).tolist()):
            totals[langs[i]] = totals.get(langs[i], 0) + words
        a, b, c = (pa.array(names[x].view(np.int64)) for x in (first[pair], last[pair], after))
        columns = ["a", "b", "c", "n", "word", "lang"]
        out = []
        for kind in ({"a": a, "b": b, "c": c, "n": pa.array(triples)},
                     {"a": pa.array(names[used].view(np.int64)), "word": pa.array(spelled, pa.string()),
                      "lang": pa.array(own, pa.string())},
                     {"n": pa.array(list(totals.values()), pa.int64()), "lang": pa.array(list(totals), pa.string())}):
            size = len(next(iter(kind.values())))
            out.append(pa.RecordBatch.from_arrays(
                [kind.get(k, pa.nulls(size, pa.string() if k in ("word", "lang") else pa.int64()))
                 for k in columns], columns))
        return out

    def count(batches: Iterator) -> Iterator:
        return chain.from_iterable(map(rows, _shards(batches)))

    return texts.mapInArrow(count, "a long, b long, c long, n long, word string, lang string")


def collocations(documents: DataFrame, settings: PhraseSettings = PhraseSettings()) -> DataFrame:
    """The best phrases of two and three words of each language.

    Texts are lower-cased (A to Z), split into pieces at punctuation and line ends, and those
    into words at blanks; NULL texts are empty, a NULL lang is `und`. A phrase of `a` places is
    scored 1,000,000 a² / (l r) for the places l and r of its parts, where the weaker cut
    counts, and left out if one longer phrase covers half of its places. Rows: lang, rank,
    phrase, a, l, r, n (all words of the language) and score. Repeated rows count as often as
    they stand there. An empty table, or one without frequent phrases, gives none. Other
    columns are ignored.
    """
    texts = documents.select(whole_text().alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = cut(_pair_counts(texts).where(F.col("n") >= settings.min_count))
    words = counts.where("b = 0").select("a", "n")
    pairs = counts.where("b <> 0")
    # summed over the shards before they are stored, and moved once for all three kinds of rows
    rows = cut(_triple_counts(texts, pairs).groupBy("a", "b", "c", "word", "lang").agg(F.sum("n").alias("n")).where(
        F.col("c").isNull() | (F.col("n") >= settings.min_count)))
    triples = rows.where("c IS NOT NULL").select("a", "b", "c", "n")
    totals = rows.where("a IS NULL").select("lang", F.col("n").alias("total"))
    spelled = rows.where("word IS NOT NULL").groupBy("a").agg(F.min("word").alias("word"), F.min("lang").alias("lang"))
    named = cut(words.join(spelled, "a").withColumnRenamed("n", "count"))

    def word(i: str) -> DataFrame:
        return named.select(F.col("a").alias(i), F.col("word").alias(f"word_{i}"), F.col("count").alias(f"n_{i}"),
                            F.col("lang").alias(f"lang_{i}"))

    def score(left: str, right: str) -> F.Column:
        # decimals keep the products exact
        exact = "cast({} as decimal(16,0))".format
        ratio = f"({exact('n')} * {exact('n')} * 1000000) div ({exact(left)} * {exact(right)})"
        return F.struct(F.expr(ratio).alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    covered = triples.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))
                                       ).alias("pair"), "n").groupBy("pair.a", "pair.b").agg(F.max("n").alias("longer"))
    two = pairs.join(covered, ["a", "b"], "left").where(
        F.coalesce(100 * F.col("longer") < settings.covered_percent * F.col("n"), F.lit(True)))
    two = two.join(word("a"), "a").join(word("b"), "b").select(
        F.col("lang_a").alias("lang"), F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n",
        score("n_a", "n_b").alias("cut"))
    three = triples.join(pairs.select("a", "b", F.col("n").alias("n_ab")), ["a", "b"]).join(
        pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc")), ["b", "c"])
    three = three.join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
    first, second = score("n_a", "n_bc"), score("n_ab", "n_c")
    three = three.select(
        F.col("lang_a").alias("lang"), F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "n",
        F.when(first["score"] <= second["score"], first).otherwise(second).alias("cut"))

    best = [F.desc("cut.score"), F.desc("n"), F.asc("phrase")]
    # the best of every part first, so that no task ranks all phrases of a language
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = two.union(three).withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= settings.top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    return ranked.where(F.col("rank") <= settings.top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("total").alias("n"), "cut.score")
