"""The text operators on small made-up rows, against brute force, round trips and odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shipwise.llm import (
    fingerprints, line_dedup, mixing, near_duplicates, packing, pseudonyms, quality, sharding, toxicity, url_filter,
)
from shipwise.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words int, row string"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "to", *(f"word{i}" for i in range(300))]) for _ in range(n))


def _rows() -> list[tuple]:
    long = _prose(1, 400)
    texts = [long, long, long.replace("word7 ", "changed "), _prose(2, 90), None, "", " \n ", "one", "one",
             "x" * 5000, _prose(3, 30_000), *(f"Menu of the site\n{_prose(i, 60)}" for i in range(10, 30))]
    rows = [(i, t, None, [None, "a", "b"][i % 3] if i < 11 else "c", 0, i, "extra") for i, t in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(empty):
    for job in (near_duplicates.near_duplicate_classes, mixing.words_taken, sharding.interleaved_shards,
                quality.keep_good, line_dedup.drop_boilerplate, fingerprints.fingerprint_documents,
                lambda d: packing.pack_documents(d, tokenizer_file()),
                lambda d: pseudonyms.pseudonymise_documents(d, "k"), lambda d: toxicity.score_toxicity(d, {})):
        assert job(empty).count() == 0


def test_near_duplicates_match_brute_force(documents):
    sets = {}
    for r in documents.collect():
        w = (r.text or "").split()
        if w:
            sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
    links = defaultdict(set)
    for a, x in sets.items():
        for b, y in sets.items():
            if a != b and len(x & y) >= 0.8 * len(x | y):
                links[a].add(b)
    got = near_duplicates.near_duplicate_classes(documents).where("doc_id <> 3").collect()
    assert len(got) == documents.count() - 2
    for r in got:
        assert r.n_links == len(links[r.doc_id]) and r.class_id == min([r.doc_id, *links[r.doc_id]])
    kept = near_duplicates.one_of_each_class(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in got} | {3})


def test_groups_of_near_copies_above_the_bucket_size_stay_whole(spark):
    rows = []
    for group in range(12):
        shared = _prose(50 + group, 104)
        rows += [(100 * group + i, f"{shared} own{group}x{i} a b c d") for i in range(30)]
    # all these pairs share a passage, so its buckets hold many unlike texts
    passage = _prose(99, 40)
    for pair in range(60):
        text = f"{passage} {_prose(200 + pair, 60)}"
        rows += [(5000 + 2 * pair, text), (5001 + 2 * pair, f"{text} more")]
    settings = near_duplicates.JoinSettings(small_bucket=20, block=25)
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), settings)
    found = {r.doc_id: (r.class_id, r.n_links) for r in got.collect()}
    assert all(found[i] == (i - i % 100, 29) for i, _ in rows if i < 5000)
    assert sum(found[i] == (i - i % 2, 1) for i, _ in rows if i >= 5000) >= 118


def test_links_of_loose_groups_of_near_copies_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for base in (_prose(301, 150), _prose(302, 150)):
        for i in range(70):
            copy = base.split()
            for _ in range(rng.choice([0, 1, 1, 2, 4, 7])):
                copy[rng.randrange(150)] = f"edit{rng.randrange(10**6)}"
            texts += [" ".join(copy)] * (1 + i % 2)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    links = [sum(len(x & y) >= 0.8 * len(x | y) for y in sets) - 1 for x in sets]
    settings = near_duplicates.JoinSettings(small_bucket=20, block=25)
    got = near_duplicates.near_duplicate_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), settings)
    assert {r.doc_id: r.n_links for r in got.collect()} == dict(enumerate(links))


def test_packed_ids_make_up_each_text(documents, spark):
    from tokenizers import Tokenizer

    marked = [(i, t, None, None, 0, 0, "") for i, t in enumerate([
        "<|endoftext|>", "One<|startoftext|>it's <|endoftext|><|endoftext|>\nÉnd <|ENDOFTEXT|> <|endoftext"], 100)]
    documents = documents.union(spark.createDataFrame(marked, SCHEMA))
    tokens = Tokenizer.from_file(tokenizer_file())
    pieces = packing.pack(packing.token_pieces(documents, tokenizer_file(), with_ids=True)).where("doc_id <> 3")
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in pieces.collect():
        texts[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
    for doc_id, text, *_ in [*_rows(), *marked]:
        if doc_id != 3:
            ids = [i for _, part in sorted(texts[doc_id]) for i in part]
            assert ids == [*tokens.encode(text or "", add_special_tokens=False).ids, 1]


def test_sequences_have_no_gaps_and_fit(documents):
    sequences = defaultdict(list)
    for r in packing.pack_documents(documents, tokenizer_file()).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_shards_differ_by_one_row_and_follow_the_mixture(documents, spark):
    rows = sharding.interleaved_shards(documents, shards=5).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    sizes = [len(v) for v in by_shard.values()]
    assert sum(sizes) == documents.count() and max(sizes) - min(sizes) <= 1
    for shard in by_shard.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
        assert 3 <= sum(r.source == "c" for r in shard) <= 5


def test_quality_measures_match_plain_python(documents):
    for r in quality.judge_quality(documents).select("row.text", "quality.*").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality.keep_good(documents).columns == documents.columns


def test_mixture_meets_targets_and_caps(documents):
    rows = mixing.words_taken(documents).collect()
    assert len(rows) == documents.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1
    assert all(abs(taken[s] - t) <= 130 for s, t in target.items())
    assert mixing.target_sizes([10, 100, 0], [5, 2, 1], 3) == [30, 80, 0]


def test_line_on_most_pages_of_a_site_goes(documents):
    for r in line_dedup.drop_boilerplate(documents).select("row.source", "row.text", "lines_dropped",
                                                           "text").toPandas().itertuples(index=False):
        assert r[2] == (1 if r[0] == "c" and r[1].startswith("Menu") else 0)
    assert line_dedup.without_boilerplate(documents).columns == documents.columns


def _site_page(seed: int) -> list[str]:
    return [_prose(1000 * seed + i, 12) for i in range(8)]


def _dropped(spark, rows: list[tuple]) -> dict[int, int]:
    cleaned = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    return {r.doc_id: r.lines_dropped for r in cleaned.select("row.doc_id", "lines_dropped").collect()
            if r.lines_dropped}


def test_lines_of_copied_pages_stay(spark):
    rows = [(i, "\n".join(_site_page(i)), "s") for i in range(300)]
    rows += [(1000 + i, "\n".join(_site_page(500)), "s") for i in range(60)]
    for i in range(60):
        lines = _site_page(501)
        lines[i % 8] += f" edited{i}"
        rows.append((2000 + i, "\n".join(lines), "s"))
    assert _dropped(spark, rows) == {}


def test_template_around_short_texts_goes(spark):
    template = [_prose(70_000 + i, 12) for i in range(20)]
    rows = [(i, "\n".join([*template[:10], _prose(i, 15), *template[10:]]), "s") for i in range(200)]
    rows += [(i, "\n".join(_site_page(i)), "s") for i in range(200, 500)]
    assert _dropped(spark, rows) == {i: 20 for i in range(200)}


def test_adverts_on_few_pages_of_a_site_go(spark):
    # adverts on 2.3 and 5 % of the pages
    rows = [(i, "\n".join([*_site_page(i), *["Buy now"] * (i < 7), *["Call us today"] * (20 <= i < 35)]), "s")
            for i in range(300)]
    assert _dropped(spark, rows) == {i: 1 for i in [*range(7), *range(20, 35)]}


def test_fingerprints_see_shared_halves(documents):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(documents).where("doc_id <> 3").collect()}
    assert len(rows) == documents.count() - 2
    assert rows[0].fingerprint == rows[1].fingerprint and rows[1].near_next == 1.0
    # the next text is short, so the copy is hardly more than the first half
    assert 0.45 < rows[10].near_edited < 0.55 and rows[10].near_next == 0.0


def test_pseudonyms_keep_format_validity_and_links():
    text = "Card 4111 1111 1111 1111 on 2024-02-29, call +1 (555) 555-0100 or a.b1@mail.example.com; not 1234567890123456"
    new, n = pseudonyms.pseudonymise(text, b"k")  # all made up
    assert n == 4 and len(new) == len(text) and new.endswith("not 1234567890123456")
    assert "4111" not in new and "2024-02-29" not in new and pseudonyms.pseudonymise(text, b"k") == (new, n)
    assert sorted(pseudonyms.permuted(i, 97, b"k") for i in range(97)) == list(range(97))


def test_rules_and_links_judge_hosts(spark):
    link = '<a href="{}">x</a>'.format
    pages = spark.createDataFrame([
        (1, "http://good.com/a", link("http://friend.org/")), (2, "http://friend.org/x", ""),
        (3, "http://bad.net/es/1", ""), (4, "http://fan.org/?q", link("http://bad.net/es/1")),
        (5, "HTTP://WWW.Example.com/en/1#t", None), (6, None, None), (7, "no host", ""), (8, "http://a.example.com/en/", ""),
    ], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got[1][1:] == ("com/", "allow") and got[2][1:] == (None, "allow")
    assert got[3][1:] == ("net/es/", "block") and got[4] == ("fan.org", None, "block")
    assert got[5] == ("www.example.com", "www.example.com/en/", "allow") and got[8][2] == "block"
    assert got[6] == got[7] == ("", None, "allow")


def test_lexicon_finds_disguised_words_on_held_out_texts(spark):
    rows = [(i, f"{_prose(i, 40)} {'blarg' if i % 4 == 0 else 'fine'} {_prose(i + 999, 9)}", int(i % 4 == 0))
            for i in range(200)]  # "blarg" is the made-up insult
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows[:160], "doc_id long, text string, toxic int"))
    tried = [*rows[160:], (900, "so bl4rg", 1), (901, None, 0), (902, "", 0)]
    scored = toxicity.score_toxicity(spark.createDataFrame(tried, "doc_id long, text string, toxic int"), lexicon)
    assert {r.doc_id: int(r.score >= 0.5) for r in scored.collect()} == {i: t for i, _, t in tried}
    assert os.path.exists(tokenizer_file())
