"""Pseudonyms and URL verdicts against plain versions. All addresses and numbers are made up."""

from __future__ import annotations

import time
from collections import defaultdict

from shipwise.llm import url_filter
from shipwise.llm.pseudonyms import pseudonymise

KEY = b"made up for the test"


def test_mail_names_change_in_every_alphabet():
    for name in ("иван", "Ωμέγα", "josé.ñu", "山田", "a1"):
        new, n = pseudonymise(f"to {name}@mail.example.com.", KEY)
        changed = new[3:].split("@")[0]
        assert n == 1 and changed != name and len(changed) == len(name) and new.endswith("@mail.example.com.")
        assert [c.isupper() for c in changed] == [c.isupper() for c in name]
        assert pseudonymise(new, b"other key")[0] != new and pseudonymise(f"to {name}@mail.example.com.", KEY)[0] == new
    assert pseudonymise("..@mail.example.com", KEY) == ("..@mail.example.com", 0)  # nothing to hide


def test_social_security_pseudonyms_are_valid_and_differ():
    old = [f"{area:03}-{group:02}-{serial:04}" for area in (1, 665, 899) for group in range(1, 100, 7)
           for serial in range(1, 9999, 555)]
    new = [pseudonymise(text, KEY)[0] for text in old]
    assert len(set(new)) == len(old)
    for text in new:
        area, group, serial = text.split("-")
        assert area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def test_long_runs_take_time_in_line_with_their_length():
    began = time.perf_counter()
    for text in ("a" * 1_000_000 + "1", "1a." * 300_000, "a@" + "b." * 300_000 + "1", "x@" * 300_000):
        pseudonymise(text, KEY)
    assert time.perf_counter() - began < 20


def test_trust_and_distrust_match_a_plain_walk(spark):
    urls = ["http://good.com/a", "http://shop.good.com/", "http://bad.net/es/x", "http://a.b.bad.net/", "http://far.org/",
            "http://near.org/", "http://b.bad.net/", None, "no address", "http://10.0.0.1/"]
    html = [None, '<a href="http://near.org/1">', "", "", "", "<a href='http://bad.net/q'> <a href=http://far.org>",
            '<a href="http://near.org/">', "", "", ""]
    rows = [(i, u, h, i, "x") for i, (u, h) in enumerate(zip(urls, html, strict=True))]
    # clashing names of other columns don't matter
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, id int, links string").repartition(3)
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}

    links = {("shop.good.com", "near.org"): 1, ("near.org", "bad.net"): 1, ("near.org", "far.org"): 1,
             ("b.bad.net", "near.org"): 1}
    for host, above in (("shop.good.com", "good.com"), ("b.bad.net", "bad.net"), ("a.b.bad.net", "b.bad.net")):
        links[host, above] = links[above, host] = 1

    def walk(edges: dict, seeds: dict) -> dict:
        totals, scores = defaultdict(int), dict(seeds)
        for (a, _), n in edges.items():
            totals[a] += n
        for _ in range(12):
            new = defaultdict(float, {h: 0.15 * s for h, s in seeds.items()})
            for (a, b), n in edges.items():
                new[b] += 0.85 * scores.get(a, 0.0) * n / totals[a]
            scores = new
        return scores

    trust = walk(links, {"good.com": 0.5, "shop.good.com": 0.5})
    distrust = walk({(b, a): n for (a, b), n in links.items()}, {"bad.net": 1.0})
    for r in got.values():
        assert abs(r.trust - trust.get(r.host, 0)) < 1e-12 and abs(r.distrust - distrust.get(r.host, 0)) < 1e-12
        if r.rule is None:
            assert r.verdict == ("block" if distrust.get(r.host, 0) > trust.get(r.host, 0) else "allow")
    assert [got[i].verdict for i in (0, 2, 3, 4, 7, 8, 9)] == ["allow", "block", "block", "allow", "allow", "allow", "allow"]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
