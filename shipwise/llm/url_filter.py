"""Web addresses judged by rules, and by links where no rule fits.

Hosts link to hosts, and a host is tied to the domain above it, since one owner runs both. Trust starts at hosts that an allow rule covers and flows along the
links, as a personalised PageRank; distrust starts at hosts that a block rule covers and
flows against the links, from a bad host to those that link to it. A host that gathers
more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions.lineage import cut

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the url's path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark, hash or the end, lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[Rule]) -> Column:
    """verdict and rule of the longest rule that fits columns `host` and `path`, or NULL."""
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: len(str(r))):
        same = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        found = F.struct(F.lit(r.verdict).alias("verdict"), F.lit(str(r)).alias("rule"))
        fits = F.when(same & F.col("path").startswith(r.path), found).otherwise(fits)
    return fits


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and links: how many pages of a host link to another host."""
    found = F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(r"(?i)href\s*=\s*[\"']?(https?://[^\"'\s>]+)"), F.lit(1)), host_of))
    rows = pages.select(host_of(F.col("url")).alias("source"), F.explode(found).alias("target"))
    rows = rows.where("source <> target AND source <> '' AND target <> ''")
    return rows.groupBy("source", "target").agg(F.count("*").alias("links"))


def domain_links(hosts: DataFrame) -> DataFrame:
    """source, target and links: every host with the domain above it, both ways, down to two labels."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.struct(
        F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("a"),
        F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("b")))
    named = hosts.where((F.size(labels) > 2) & ~F.col("host").rlike(r"^[\d.:]*$"))
    pairs = named.select(F.explode(F.slice(above, 1, F.size(labels) - 2)).alias("p")).select("p.a", "p.b").distinct()
    one = F.lit(1).cast("long").alias("links")
    return pairs.select(F.col("a").alias("source"), F.col("b").alias("target"), one).union(pairs.select("b", "a", one))


def spread(links: DataFrame, seeds: DataFrame, steps: int = 12, damping: float = 0.85) -> DataFrame:
    """host and score after `steps` rounds of PageRank that restarts at `seeds` (host, start).

    Each host passes its score on along `links` (source, target, share of its links).
    Scores of a round are summed in every task before they are moved.
    """
    scores = seeds.select("host", F.col("start").alias("score"))
    for step in range(steps):
        passed = links.join(scores, links.source == scores.host).select(
            F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        restart = seeds.select("host", (F.col("start") * (1 - damping)).alias("score"))
        scores = passed.union(restart).groupBy("host").agg(F.sum("score").alias("score"))
        if step % 4 == 3:  # keeps the plan short and a lost executor cheap
            scores = cut(scores)
    return scores


def _shares(links: DataFrame, source: str, target: str) -> DataFrame:
    totals = links.groupBy(F.col(source).alias("source")).agg(F.sum("links").alias("total"))
    return links.select(F.col(source).alias("source"), F.col(target).alias("target"), "links").join(
        totals, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, threshold: float = 1.0) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every page.

    The longest fitting rule decides. Without one, a host is blocked when its distrust
    exceeds `threshold` times its trust; hosts that no link ties to a seed have neither and
    are allowed, as are NULL urls and urls without a host. Seeds are hosts with pages that a
    rule covers, each weighted by its share of them; trust and distrust add up to 1 each.
    Repeated pages count each time; an empty table gives no rows; a very long html is read
    whole; other columns may have any name.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.withColumn("fits", longest_rule(rules))
    hosts = judged.groupBy("host").agg(
        *(F.avg(F.when(F.col("fits.verdict") == v, 1.0).otherwise(0.0)).alias(v) for v in ("allow", "block")))
    links = cut(host_links(pages).union(domain_links(hosts)).groupBy("source", "target").agg(
        F.sum("links").alias("links")))
    scores = None
    for verdict, name, ends in (("allow", "trust", ("source", "target")), ("block", "distrust", ("target", "source"))):
        seeds = hosts.where(F.col(verdict) > 0)
        total = seeds.agg(F.sum(verdict)).head()[0] or 1.0
        seeds = seeds.select("host", (F.col(verdict) / total).alias("start"))
        found = spread(_shares(links, *ends), seeds).withColumnRenamed("score", name)
        scores = found if scores is None else scores.join(found, "host", "full")
    bad = F.coalesce("distrust", F.lit(0.0)) > threshold * F.coalesce("trust", F.lit(0.0))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
