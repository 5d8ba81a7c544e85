"""Removal of site boilerplate: lines that a large share of one site's pages carry.

How often a line occurs says little until it is set against the size of its site. Pages
are grouped by site, each line's pages are divided by the pages of the site, and lines
above a ratio are cut from every page of that site. Copies of a page count as one, or its own
text would pass for boilerplate; pages of one template, each with a line of its own, count each.
A line that many sites share, each on few of its pages, stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut
from shipwise.llm.text import BLANKS, whole_text, words

#: Word triples that stand for a page's text when it is compared with others.
MARKS = 16
#: Word triples that stand for a line. An edited word changes three, so a line with two of them
#: edited still shares one with its original.
LINE_MARKS = 7
#: Words from which on a line can be a page's own text.
OWN_WORDS = 8


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def _has_words(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) != ""


def _least_triples(of: Column, n: int) -> Column:
    """The `n` distinct word triples of least hash in an array of words, each hashed with the site."""
    triples = F.transform(of, lambda w, i: F.xxhash64("site", w, F.get(of, i + 1), F.get(of, i + 2)))
    return F.slice(F.sort_array(F.array_distinct(triples)), 1, n)


def _pages_with_own_text(alike: DataFrame) -> DataFrame:
    """Of pages that resemble others, the `page`s with a line that is no version of another page's line.

    `alike` has page, site and lines. Each different line counts once, however many pages carry it.
    """
    lines = alike.select("site", "page", F.explode("lines").alias("line")).groupBy("site", "line.key").agg(
        F.count("*").alias("carriers"), F.first("page").alias("page"), F.first("line.marks").alias("marks"))
    marks = lines.select("page", "key", F.size("marks").alias("size"), (F.col("carriers") == 1).alias("once"),
                         F.explode("marks").alias("mark"))
    single = marks.groupBy("mark").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in (
        "page", "key", "size", "once")]).where("n = 1 AND once")
    return single.groupBy("page", "key", "size").count().where("count = size").select("page").distinct()


def line_carriers(documents: DataFrame, site: str = "source") -> DataFrame:
    """Per site and line key, its `carriers` and the site's `pages`, where copies count once.

    Equal texts are one page. Of the others, each page counts as 1 / n if n pages of its site
    share two thirds of its text, so a group of near copies adds up to about one page, and
    only lines amid different texts gather carriers. What pages share is told by the word
    triples of least hash, which near copies have in common. Pages that share a long template
    resemble each other too. They are compared again line by line: a page with a line of
    `OWN_WORDS` words or more that isn't an edited line of another page counts in full.
    """
    texts = documents.select(F.col(site).alias("site"), whole_text().alias("text"))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), _has_words), lambda x: F.struct(
        _line_key(x).alias("key"), words(x).alias("words"))))
    pages = cut(texts.select("*", words(F.col("text")).alias("words"), lines.alias("lines")).select(
        "site", F.xxhash64("site", "text").alias("page"),
        F.transform("lines", lambda x: F.struct(x["key"].alias("key"), F.when(
            F.size(x["words"]) >= OWN_WORDS, _least_triples(x["words"], LINE_MARKS)).alias("marks"))).alias("lines"),
        _least_triples(F.col("words"), MARKS).alias("marks")).distinct())

    marks = pages.select("page", F.size("marks").alias("size"), F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    alike = cut(marks.join(shared, "mark").groupBy("page", "size").agg(
        F.sort_array(F.collect_list("n"), asc=False).alias("n")).select(
        "page", F.get("n", F.floor(F.col("size") * 2 / 3).cast("int")).alias("alike")).where("alike > 1"))
    own = _pages_with_own_text(pages.join(alike, "page", "left_semi"))
    weights = alike.join(own, "page", "left_anti")
    weighed = cut(pages.join(weights, "page", "left").select(
        "site", F.col("lines.key").alias("lines"), (1 / F.coalesce("alike", F.lit(1))).alias("weight")))
    totals = weighed.groupBy("site").agg(F.sum("weight").alias("pages"))
    counts = weighed.select("site", "weight", F.explode("lines").alias("key")).groupBy("site", "key").agg(
        F.sum("weight").alias("carriers"))
    return counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site"))).select(
        "c.site", "key", "carriers", "pages")


def site_boilerplate(documents: DataFrame, site: str = "source", max_ratio: float = 0.02,
                     min_pages: int = 5) -> DataFrame:
    """Per site, the keys of its boilerplate lines: columns `site` and `keys`.

    A line counts once a page, however often it stands there, and copies of a page count
    once (see `line_carriers`). In sites of 500 pages, short lines that repeat by chance are
    on up to 1.6 % of the pages, so the ratio lies above. The keys of a site are few: they
    number at most the lines of an average page divided by `max_ratio`.
    """
    counts = line_carriers(documents, site)
    often = (F.col("carriers") >= min_pages) & (F.col("carriers") >= max_ratio * F.col("pages"))
    return counts.where(often).groupBy("site").agg(F.collect_list("key").alias("keys"))


def drop_boilerplate(documents: DataFrame, site: str = "source", max_ratio: float = 0.02,
                     min_pages: int = 5) -> DataFrame:
    """Each row of `documents` as the struct `row`, its cleaned `text` and `lines_dropped`.

    Lines are compared without the white space around them; blank lines never count and
    always stay. Documents without a site form a site of their own. A NULL text stays NULL,
    a text that is boilerplate throughout becomes empty, and a site with few pages keeps
    every line that fewer than `min_pages` of them carry. Copies and near copies of a page
    don't make its lines boilerplate. Other columns may have any name.
    """
    keys = site_boilerplate(documents, site, max_ratio, min_pages)
    rows = documents.select(F.struct("*").alias("row"), F.col(site).alias("own_site"))
    joined = rows.join(keys, F.col("own_site").eqNullSafe(F.col("site")), "left")
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda x: ~(_has_words(x) & F.array_contains("keys", _line_key(x))))
    return joined.select("row", "keys", lines.alias("lines"),
                         F.when(F.col("keys").isNull(), lines).otherwise(kept).alias("kept")).select(
        "row",
        F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n")).alias("text"),
        F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long").alias("lines_dropped"),
    )


def without_boilerplate(documents: DataFrame, site: str = "source", max_ratio: float = 0.02,
                        min_pages: int = 5) -> DataFrame:
    """`documents` with site boilerplate cut from `text` and `n_chars` kept in step."""
    cleaned = drop_boilerplate(documents, site, max_ratio, min_pages)
    out = {c: F.col("row")[c] for c in documents.columns}
    out["text"] = F.col("text")
    if "n_chars" in out:
        kind = documents.schema["n_chars"].dataType
        out["n_chars"] = F.when(F.col("text").isNull(), out["n_chars"]).otherwise(F.length("text")).cast(kind)
    return cleaned.select(*(value.alias(name) for name, value in out.items()))
