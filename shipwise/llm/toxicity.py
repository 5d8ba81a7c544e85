"""Toxicity scores from a weighted lexicon matched with Aho-Corasick.

The lexicon is learned from labelled documents: words and beginnings of words that stand
in toxic documents far more often than in others, weighted by how much more often. Texts
are folded first (accents, lookalike letters, digits for letters), so disguised words
match too. Weights of the matches are summed, less those inside exception phrases, and set
against the length of the text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut

#: Cyrillic and Greek letters that look like Latin ones, and the digits and signs that
#: stand for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o", "ß": "ss",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
#: Soft hyphen and characters of no width, which can part a word unseen.
_INVISIBLE = dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))
_TABLE = str.maketrans(LOOKALIKES | DIGITS) | _INVISIBLE
_BREAKS = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class LexiconSettings:
    #: Labelled documents learned from: about so many of each label, by hash of their id.
    sample: int = 4000
    #: Words of harmless text that weigh as much as one unit of a match.
    words_per_unit: int = 300
    prefixes: tuple[int, ...] = (4, 5, 6, 7, 8)
    #: A term stands in at least so many toxic documents, and in toxic ones mostly.
    min_documents: int = 5
    min_odds: float = 20.0
    common_share: float = 0.03
    #: Harmless phrases; a match inside one doesn't count.
    exceptions: tuple[str, ...] = ("trash can", "trash bin", "pond scum", "class clown")


def fold(text: str) -> str:
    """Lower case without accents or disguises, one space before, between and after words."""
    text = text.lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return " " + _BREAKS.sub(" ", text.translate(_TABLE)).strip() + " "


def _terms(text: str, prefixes: Sequence[int]) -> set[str]:
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for n in prefixes for w in words if len(w) >= n}


def sample_labelled(documents: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """text and toxic of about `sample` documents of either label.

    They are chosen by a hash of their ids before any text is read, so the texts that move are
    as few as the sample, however large the corpus.
    """
    totals = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(2**31)) / 2**31
    chosen = labels.where(share < F.coalesce(*[
        F.when(F.col("toxic") == label, F.lit(sample / n)) for label, n in totals.items()], F.lit(0.0)))
    return documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id").select(
        "text", "toxic")


def _choose(found: list[frozenset[str]], clean: dict[str, int], settings: LexiconSettings) -> dict[str, int]:
    """Terms that together explain the toxic texts: those in most texts not yet explained first.

    Words that merely stand beside toxic ones explain no text of their own, so copies of
    a toxic text don't bring in its other words. Terms that many of the texts hold follow,
    explained or not. Returns the number of texts that hold each term.
    """
    holders: dict[str, set[int]] = {}
    for i, terms in enumerate(found):
        for term in terms:
            holders.setdefault(term, set()).add(i)
    sizes = {term: len(texts) for term, texts in holders.items()}
    chosen = {}
    while holders:
        best = max(holders, key=lambda t: (len(holders[t]) - 5 * clean[t], -len(t), t))
        covered = set(holders.pop(best))
        if len(covered) < settings.min_documents:
            break
        chosen[best] = sizes[best]
        for term in list(holders):
            holders[term] -= covered
            if len(holders[term]) < settings.min_documents:
                del holders[term]
    common = [t for t, n in sizes.items() if n >= settings.common_share * len(found)]
    for term in sorted(common, key=lambda t: (5 * clean[t] - sizes[t], len(t), t)):
        if sizes[term] >= settings.min_documents and not any(
                term.startswith(t) or t.startswith(term) for t in chosen):
            chosen[term] = sizes[term]
    return chosen


def learn_lexicon(labelled: DataFrame, settings: LexiconSettings = LexiconSettings()) -> dict[str, float]:
    """Terms and their weights from rows with text and toxic (0 or 1).

    A term starts with a space, where a word begins, and ends with one if it is a whole
    word. Its weight is the logarithm of how much more often toxic texts hold it. Without
    toxic rows the lexicon is empty. Some thousand rows of either label settle it; from a
    larger table take a sample first, see `sample_labelled`.
    """
    rows = cut(labelled.where("text <> '' AND toxic IS NOT NULL").select(
        "text", F.col("toxic").cast("int").alias("toxic")).distinct())
    prefixes = settings.prefixes

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counts, documents = (Counter(), Counter()), [0, 0]
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[toxic].update(_terms(text, prefixes))
                documents[toxic] += 1
        terms = ["", *counts[1], *(t for t in counts[0] if t not in counts[1])]
        columns = [[documents[k], *(counts[k][t] for t in terms[1:])] for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                                         ["term", "clean", "toxic"])

    counts = rows.repartition(8).mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    kept = counts.where((F.col("term") == "") | (F.col("toxic") >= settings.min_documents)).collect()
    totals = next((r for r in kept if r.term == ""), None)
    if not totals or not totals.toxic:
        return {}

    def odds(toxic: int, clean: int) -> float:
        return ((toxic + 0.5) / (totals.toxic + 1)) / ((clean + 0.5) / (totals.clean + 1))

    clean = {r.term: r.clean for r in kept if r.term and odds(r.toxic, r.clean) >= settings.min_odds}

    def find(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [sorted(_terms(t, prefixes) & clean.keys()) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["terms"])

    found = rows.where("toxic = 1").select("text").mapInArrow(find, "terms array<string>").collect()
    chosen = _choose([frozenset(r.terms) for r in found], clean, settings)
    return {term: math.log(odds(toxic, clean[term])) for term, toxic in chosen.items()}


def score_toxicity(documents: DataFrame, lexicon: dict[str, float],
                   settings: LexiconSettings = LexiconSettings()) -> DataFrame:
    """doc_id, score and matches of every row, over its whole text.

    The score is w / (w + 1 + words / `words_per_unit`) for summed weights w: 0 without a match.
    One clear match is enough for 0.5 in a short text, while a long one needs several. NULL and empty texts
    score 0; repeated rows score alike; only doc_id and text are read.
    """
    exceptions, length = settings.exceptions, settings.words_per_unit

    def score(batches: Iterator) -> Iterator:
        import ahocorasick
        import pyarrow as pa

        automaton = ahocorasick.Automaton()
        for term, weight in lexicon.items():
            automaton.add_word(term, (len(term), weight))
        for phrase in exceptions:
            automaton.add_word(fold(phrase), (len(fold(phrase)), None))
        if lexicon:
            automaton.make_automaton()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            scores, matches = [], []
            for text in texts:
                folded = fold(text or "")
                found = [(end - n + 1, end, w) for end, (n, w) in automaton.iter(folded)] if lexicon else []
                free = [(a, b) for a, b, w in found if w is None]
                hits = [w for a, b, w in found if w is not None and not any(x <= a and b <= y for x, y in free)]
                weight = sum(hits)
                scores.append(weight / (weight + 1 + folded.count(" ") / length) if hits else 0.0)
                matches.append(len(hits))
            yield pa.RecordBatch.from_arrays([ids, pa.array(scores, pa.float64()), pa.array(matches, pa.int64())],
                                             ["doc_id", "score", "matches"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, matches long")


def judge_toxicity(documents: DataFrame, labels: DataFrame,
                   settings: LexiconSettings = LexiconSettings(), folds: int = 5) -> DataFrame:
    """doc_id, held_out, score, predicted and matches of every document.

    Documents whose crc32(doc_id) is divisible by `folds` are held out: their labels are
    never learned from, so they measure the lexicon. `predicted` is 1 from a score of 0.5.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    known = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    lexicon = learn_lexicon(sample_labelled(documents, known, settings.sample), settings)
    return score_toxicity(documents, lexicon, settings).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "matches")
