"""Document fingerprints by winnowing, and how alike two fingerprints are.

Every run of five words gets a hash. Of each four neighbouring hashes the least is chosen,
the rightmost where two are equal, and kept with its position. Two texts that share eight
words in a row (five and three more) therefore share at least one chosen hash, wherever
the words stand, and the positions say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.llm.text import whole_text, words

GRAM = 5
WINDOW = 4
_POSITION_BITS = 24


def add_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add `out`: the chosen hashes of column `text`, in order, as an array of longs.

    Each long holds 40 bits of hash above 24 bits that fall as the position rises, so that
    the least long is also the rightmost of equal hashes. A text of fewer than five words
    has one hash, over all of them; a text without words has none. Beyond 16.7 million
    words positions start again from 0; the hashes still cover the whole text.
    """
    own, grams = f"_{out}_words", f"_{out}_grams"
    last = (1 << _POSITION_BITS) - 1
    df = df.withColumn(own, words(F.col(text)))

    def packed(_: Column, i: Column) -> Column:
        parts = [F.get(F.col(own), i + k) for k in range(GRAM)]
        return F.xxhash64(*parts).bitwiseAND(F.lit(~last)) + (last - i.bitwiseAND(F.lit(last)))

    size = F.size(own)
    full = F.greatest(size - (GRAM - 1), F.least(size, F.lit(1)))
    df = df.withColumn(grams, F.slice(F.transform(own, packed), 1, full))
    least = F.transform(
        grams, lambda g, i: F.least(g, *(F.get(F.col(grams), i + k) for k in range(1, WINDOW)))
    )
    size = F.size(grams)
    windows = F.greatest(size - (WINDOW - 1), F.least(size, F.lit(1)))
    return df.withColumn(out, F.array_distinct(F.slice(least, 1, windows))).drop(own, grams)


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, _POSITION_BITS)))


def positions(fingerprint: Column) -> Column:
    """Where each chosen hash begins, counted in words from 0."""
    last = (1 << _POSITION_BITS) - 1
    return F.transform(fingerprint, lambda x: (last - x.bitwiseAND(F.lit(last))).cast("int"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as text: each hash and position as 16 hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x)), " ")


def likeness(a: str, b: str) -> Column:
    """Share of the hashes of either column that both have: 1 for equal sets, also empty ones."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def with_next_document(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """doc_id, text, next_text: each document beside the one with the next lower id.

    The lowest id is followed by the highest. Ids are cut into ranges of about equal size,
    each range is walked on its own, and the document that begins a range (one for each
    range) is looked up by the end of the range before it. Each text is shuffled once.
    """
    spark = documents.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select("doc_id", whole_text().alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 100 * n)).head()[0]
    bounds = F.array(*(F.lit(c).cast("long") for c in sorted(set(cuts or []))))
    span = F.size(F.filter(bounds, lambda b: b < F.col("doc_id")))
    docs = docs.withColumn("span", span)
    # one row for each range
    tops = docs.groupBy("span").agg(F.max("doc_id").alias("top")).orderBy("span").collect()
    before = {r.top: tops[(i + 1) % len(tops)].span for i, r in enumerate(tops)}
    heads = docs.where(F.col("doc_id").isin(list(before))).groupBy("doc_id").agg(F.max("text").alias("head"))
    after = F.create_map(*(F.lit(x) for kv in before.items() for x in kv)) if before else F.lit(None)
    heads = heads.select(after[F.col("doc_id")].alias("span"), "head") if before else heads.select(
        F.lit(0).alias("span"), "head")
    down = Window.partitionBy("span").orderBy(F.desc("doc_id"), "text")
    return (
        docs.withColumn("below", F.lead("text").over(down))
        .join(heads, "span", "left")
        .select("span", "doc_id", "text", F.coalesce("below", "head").alias("next_text"))
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of a half-overwritten copy, and their likeness.

    The copy has its last half (rounded down, in code points) replaced by the beginning of
    the next document. Gives doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A NULL text counts as empty; the only
    document of a table is followed by itself; repeated ids follow each other by text;
    other columns are ignored.
    """
    docs = with_next_document(documents)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half),
        F.substring(F.col("next_text"), F.lit(1), half),
    )
    docs = docs.withColumn("edited", edited)
    for text, out in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        docs = add_fingerprint(docs, text, out)
    docs = docs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), "own", "changed",
        *(hashes(F.col(c)).alias(f"{c}_hashes") for c in ("own", "changed", "following")),
    )
    return docs.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness("own_hashes", "changed_hashes").alias("near_edited"),
        likeness("own_hashes", "following_hashes").alias("near_next"),
    )
