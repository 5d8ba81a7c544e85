"""Quality verdicts: length and repetition guards, then distance from ordinary prose.

A document that passes the guards is compared with reference histograms:

- its character classes (small letters, capitals, white space, punctuation, other
  signs) with those of running prose, and
- how often it uses the commonest words of each language with how often that
  language does; the nearest language counts.

Both use the Jensen-Shannon distance (0 for equal histograms, 1 for disjoint ones).
A document is rejected when it is far from prose in both respects, so a text full of
ids keeps its place as long as it reads like a language, and so does a short text
that happens to use few common words. Digits are left out of the character classes:
numbers say nothing about the prose around them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.text import BLANKS, whole_text, words

#: The twelve commonest words of each language, commonest first.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "pour"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "las", "del", "un", "por"),
}
#: Shares of small letters, capitals, white space, punctuation and other signs in prose.
PROSE_CLASSES = (0.797, 0.016, 0.165, 0.021, 0.001)
SYMBOLS = "#*$%&|<>"


def zipf_shares(n: int) -> list[float]:
    """Expected share of all words for the `n` commonest, by Zipf's law, then the rest."""
    shares = [0.063 / rank**0.85 for rank in range(1, n + 1)]
    return [*shares, 1 - sum(shares)]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds. Distances run from 0 (like the reference) to 1."""

    min_words: int = 50
    max_repeated_percent: int = 50
    #: Below these lengths a histogram is too noisy to judge, and the document passes.
    min_histogram_words: int = 50
    min_histogram_chars: int = 200
    max_word_distance: float = 0.24
    max_class_distance: float = 0.15
    common_words: Mapping[str, Sequence[str]] = field(default_factory=lambda: COMMON_WORDS)


def _count_parts(column: str, parts: Sequence[str]) -> Column:
    """How often each of `parts` stands in the text, as an array."""
    text = F.col(column)

    def count(part: Column) -> Column:
        rest = F.replace(text, part, F.lit(""))
        return ((F.octet_length(text) - F.octet_length(rest)) / F.octet_length(part)).cast("int")

    return F.transform(F.array(*map(F.lit, parts)), count)


def _distance(own: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance between an array of shares and a reference."""

    def term(p: Column, q: Column) -> Column:
        def part(x: Column) -> Column:
            return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)

        return part(p) + part(q)

    terms = F.zip_with(own, F.array(*map(F.lit, reference)), term)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`: words inside a three-word window that occurs twice or more.

    Windows are compared by a 64-bit hash. Sorting (hash, position) brings equal
    windows together; each repeated window then covers the words up to the next one.
    """
    size = F.size("words")
    hashes = F.transform(
        "words",
        lambda w, i: F.xxhash64(w, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2)),
    )
    df = df.withColumn("windows", F.slice(hashes, 1, F.greatest(size - 2, F.lit(0))))
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))
    repeated = F.filter(
        "ordered",
        lambda x, i: (x.h == F.get(F.col("ordered"), i - 1).h) | (x.h == F.get(F.col("ordered"), i + 1).h),
    )
    df = df.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x.i)))
    covered = F.transform(
        "starts", lambda p, i: F.least(F.lit(3), F.coalesce(F.get(F.col("starts"), i + 1) - p, F.lit(3)))
    )
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long"))


def judge_quality(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Each row of `documents` as the struct `row`, beside the struct `quality`.

    `quality` holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    word_distance, class_distance, base_failed and kept. Every measure covers the whole
    text. NULL and empty texts have no words and fail; repeated rows are judged alike;
    an empty table gives no rows. Only `text` is read, so other columns may have any name.
    One pass over the rows, without a shuffle.
    """
    text = F.col("text")
    df = documents.select(F.struct("*").alias("row"), whole_text().alias("text"))
    df = _repeated_words(df.withColumn("words", words(text)))

    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    languages = list(rules.common_words.values())
    known = [w for ws in languages for w in ws]
    hits = F.array_join(F.filter("words", lambda w: w.isin(known)), "  ")
    rest = F.regexp_replace(text, r"\p{Ll}+", "")
    df = df.select(
        "row", "text", "n_repeat_words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_parts("text", list(SYMBOLS)).alias("symbols"),
        lines.alias("lines"),
        F.concat(F.lit(" "), hits, F.lit(" ")).alias("hits"),
        F.length(text).alias("chars"),
        rest.alias("rest"),
    )
    df = df.withColumns({
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_symbols": F.aggregate("symbols", F.lit(0), lambda a, b: a + b).cast("long"),
        "counts": _count_parts("hits", [f" {w} " for w in known]),
        "small": F.col("chars") - F.length("rest"),
        "capitals": F.length("rest") - F.length(F.regexp_replace("rest", r"\p{Lu}+", "")),
        "blanks": F.length("rest") - F.length(F.regexp_replace("rest", r"\s+", "")),
        "points": F.length("rest") - F.length(F.regexp_replace("rest", r"[.,;:!?'\"()\-]+", "")),
        "digits": F.length("rest") - F.length(F.regexp_replace("rest", r"\p{Nd}+", "")),
    })
    classes = [F.col(c) for c in ("small", "capitals", "blanks", "points")]
    classes.append(F.col("chars") - F.col("digits") - sum(classes[1:], classes[0]))
    judged = F.greatest(F.col("chars") - F.col("digits"), F.lit(1))

    first, distances = 1, []
    for i, ws in enumerate(languages):
        share = F.transform(F.slice("counts", first, len(ws)), lambda n: n / F.greatest("n_words", F.lit(1)))
        df = df.withColumn(f"shares_{i}", share)
        others = 1 - F.aggregate(f"shares_{i}", F.lit(0.0), lambda a, b: a + b)
        distances.append(_distance(F.concat(f"shares_{i}", F.array(others)), zipf_shares(len(ws))))
        first += len(ws)
    df = df.withColumns({
        "word_distance": F.least(*distances, F.lit(1.0)),
        "class_distance": _distance(F.array(*(c / judged for c in classes)), PROSE_CLASSES),
        "base_failed": (F.col("n_words") < rules.min_words)
        | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")),
    })
    foreign = (
        (F.col("n_words") >= rules.min_histogram_words)
        & (F.col("chars") >= rules.min_histogram_chars)
        & (F.col("word_distance") > rules.max_word_distance)
        & (F.col("class_distance") > rules.max_class_distance)
    )
    return df.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "word_distance", "class_distance", "base_failed",
        (~F.col("base_failed") & ~foreign).alias("kept"),
    ).alias("quality"))


def keep_good(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of `documents` whose text passes, with their columns as they came."""
    judged = judge_quality(documents, rules)
    # A filter would make Spark derive constraints from every measure, which takes it minutes.
    # Rows are dropped by expanding an empty list instead; the random part, always true,
    # keeps Spark from putting a filter there itself.
    kept = F.col("quality.kept") & (F.rand(0) >= 0)
    return judged.select(F.inline(F.when(kept, F.array("row"))))
