"""Phrases, repeated passages and whitening against plain computations, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shipwise.llm import phrases, repeats, whitening
from shipwise.llm.phrases import PhraseSettings

SCHEMA = "doc_id long, text string, lang string, start int, n string"


def _prose(rng: random.Random, n: int, words: list[str]) -> str:
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcDEé") for _ in range(rng.randint(1, 7))) for _ in range(60)]
    shared, other = _prose(rng, 40, words), _prose(rng, 25, words)
    found = [shared, shared, None, "", " \n ", "x" * 700, "ab" * 300 + "x" * 150, "x" * 99, "x" * 100,
             _prose(rng, 30_000, words), _prose(rng, 50, words) + shared + other, other + "é" + other]
    # many near copies that each differ somewhere else
    found += [(shared + other + shared)[i % 7 : 150 + i] + str(i) + (other + shared)[i : i + 170] for i in range(120)]
    return [(i, t, [None, "a", "b"][i % 3], i, "other") for i, t in enumerate(found)]


def test_repeats_match_brute_force(spark, texts):
    seen, want = set(), {}
    for doc_id, text, *_ in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    df = spark.createDataFrame([*texts, texts[9]], SCHEMA).repartition(5)  # a repeated row changes nothing
    got = repeats.drop_repeats(df).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_long_texts_are_judged_across_steps(spark, monkeypatch):
    rng = np.random.default_rng(1)
    data = rng.integers(97, 123, 3_000_000).astype(np.uint8).tobytes().decode()
    copied = data[1_048_000:1_049_500]  # lies across the end of a step
    got = repeats.repeated_spans(spark.createDataFrame([(1, data), (2, "#" + copied + "#")], "doc_id long, text string"))
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in got.collect()} == {1: [], 2: [(1, 1501)]}


def test_nothing_is_stored_for_texts_without_repeats(spark, monkeypatch):
    stored, cut = [], repeats.cut

    def counted(df):
        kept = cut(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(repeats, "cut", counted)
    rng = random.Random(6)
    rows = [(i, "".join(rng.choice("abcdefgh") for _ in range(2000))) for i in range(20)]
    got = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.n_removed for r in got} == {0} and sum(stored) == 0


def _phrases_by_hand(rows: list[tuple], least: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            if any(2 * b >= a for q, b in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:2000]):
            found.append((lang, i + 1, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_phrases_match_a_plain_count(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD", 20_000)
    rows = [*texts, texts[0]]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), PhraseSettings(min_count=5))
    want = _phrases_by_hand(rows, 5)
    assert want and sorted(map(tuple, got.collect())) == want


def test_stored_counts_do_not_grow_with_copies(spark, texts, monkeypatch):
    stored, cut = [], phrases.cut

    def counted(df):
        kept = cut(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(phrases, "SHARD", 20_000)
    monkeypatch.setattr(phrases, "cut", counted)
    for copies in (1, 4):
        # each count is as many times higher, so the same phrases are frequent
        df = spark.createDataFrame(texts * copies, SCHEMA).repartition(3)
        phrases.collocations(df, PhraseSettings(min_count=5 * copies))
    assert stored[: len(stored) // 2] == stored[len(stored) // 2 :]


def test_components_match_a_library_solver():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 40):
        for matrix in (rng.standard_normal((n, n)), np.eye(n), np.zeros((n, n))):
            matrix = matrix @ matrix.T
            values, columns = whitening.leading_components(matrix, 4)
            assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * max(1, np.trace(matrix)))
            assert np.allclose(columns.T @ columns, np.eye(len(values)), atol=1e-12)
            assert np.allclose(matrix @ columns, columns * values, atol=1e-11 * max(1, np.trace(matrix)))


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(x) for x in rng.standard_normal(6) * [5, 3, 2, 1, 1, 1]] for _ in range(200)]
    rows = [(i, v, "other") for i, v in enumerate(vectors + vectors[:1] * 100)]  # copies count once in the fit
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] + [1.0] * 5, [1.0, 2.0]]
    rows += [(1000 + i, v, "odd") for i, v in enumerate(odd)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")).toPandas()
    assert len(got) == 4 * 300 and set(got.n) == {200} and got.identity_error.max() < 1e-9
    white = got[got.vec_id < 200].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(white.T @ white / 200, np.eye(4), atol=1e-9)
    x = np.floor(np.array(vectors) * 256).astype(int)
    deviation = ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert got[got.component == 1].set_index("vec_id").deviation[:200].tolist() == deviation.tolist()


def test_nothing_comes_from_empty_tables_or_equal_vectors(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repeats.drop_repeats(nothing).count() == 0 and phrases.collocations(nothing).count() == 0
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
