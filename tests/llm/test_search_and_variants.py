"""Spelling variants, ranked search and close embeddings against brute force on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from provmesh.llm import embedding_dedup, search, spelling

DOCS = "doc_id long, text string, source string, n long, word string, score double"  # with clashing names


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1, "x", 0.5) for i, t in texts], DOCS)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("tile", [20_000, 7])
def test_spelling_variants_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    pick = random.Random(1)
    base = ["".join(pick.choices("abÉ", k=pick.randint(4, 7))) for _ in range(150)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    texts = [(None, None), (1, ""), (2, "ab 12 ab"), (3, "Straße STRAßE, straße; strase strase strase " * 2)]
    texts.append((4, " ".join(["kaaaa"] * 3 + ["kbaaa"] * 7 + ["kbbaa"] * 15 + ["kbbba"] * 40 + ["kbbbb"] * 90)))
    for i in range(60):
        texts.append((i + 10, " ".join(pick.choices(base, weights=[1 / (k + 1) for k in range(len(base))], k=80))))
    count = Counter()
    for _, text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        count.update("".join(c.lower() if c.isascii() else c for c in r) for r in runs)
    known = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        form[w] = best if best and known[best] >= 2 * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {w: (form[w], root(w), known[w], len(near[w]), known.get(form[w])) for w in known}
    rows = spelling.spelling_variants(table(spark, texts)).collect()
    assert len(rows) == len(want) and any(form[f] for f in form.values() if f)
    assert {r["word"]: tuple(r)[1:] for r in rows} == want
    assert spelling.spelling_variants(table(spark, [])).count() == 0


@pytest.mark.parametrize("cells, terms", [(1 << 24, 1 << 15), (300, 12)])
def test_search_matches_brute_force(spark, monkeypatch, cells, terms):
    monkeypatch.setattr(search, "CELLS", cells)
    monkeypatch.setattr(search, "TERMS", terms)
    monkeypatch.setattr(search, "BLOCK", 4)
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdeé7", k=pick.randint(1, 4))) for _ in range(80)]

    def text(n):
        return "-".join(pick.choices(words, weights=[1 / (k + 1) for k in range(len(words))], k=n)).capitalize()

    texts = [(-1, None), (0, ""), (1, " .,"), (2, "zebra " * 5000), (3, "Zebra É")]
    texts += [(i + 10, text(pick.randint(1, 60))) for i in range(300)]
    texts += [(i + 1000, texts[20][1]) for i in range(40)]  # more copies than places
    items = [(1, text(12)), (2, "zebra zebra"), (3, None), (4, "!"), (5, "unknownterm"), (6, texts[20][1]), (6, texts[20][1])]
    found = search.search(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()

    def split(t):
        low = "".join(c.lower() if c.isascii() else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)

    docs = {i: Counter(split(t)) for i, t in texts if split(t)}
    size, total = len(docs), sum(d.total() for d in docs.values())
    df = Counter(w for d in docs.values() for w in d)
    want = []
    for item, query in dict(items).items():
        scores = {}
        for i, d in docs.items():
            m = 75 + 25 * d.total() * size // total
            scores[i] = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * df[w] + 1)))
                            * (10**9 * d[w] // (1000 * d[w] + 12 * m)) for w in split(query) if w in d)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:20]
        want += [(item, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == want
    assert search.search(table(spark, []), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search.search(table(spark, texts), spark.createDataFrame([], "item_id long, text string")).count() == 0


def vectors_around(centres, copies, noise, seed=3):
    pick = np.random.default_rng(seed)
    rows = []
    for _ in range(centres):
        centre = pick.standard_normal(16)
        rows += [(centre + noise * pick.standard_normal(16)).astype("f4").tolist() for _ in range(copies)]
    return rows


@pytest.mark.parametrize("bucket, recall", [(2048, 1.0), (32, 1.0)])
def test_close_embeddings_match_brute_force(spark, monkeypatch, bucket, recall):
    monkeypatch.setattr(embedding_dedup, "BUCKET", bucket)
    vectors = vectors_around(40, 12, 0.2)
    vectors += [vectors[0]] * 50 + [[2 * x for x in vectors[0]]]  # equal ones and a scaled one
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors + odd)]
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")).collect()}
    assert len(got) == len(rows)
    unit = np.array(vectors, "f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    links = np.array([got[i]["n_links"] for i in range(len(unit))])
    assert (links <= close.sum(1)).all() and links.sum() >= recall * close.sum()
    group = np.arange(len(unit))
    for _ in group:
        group = np.minimum(group, np.where(close, group, len(group)).min(1))
    if recall == 1:
        assert [got[i]["component_id"] for i in range(len(unit))] == group.tolist()
    assert all(got[i]["component_id"] >= group[i] for i in range(len(unit)))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())
    assert all(tuple(got[i])[1:] == (0, i, True) for i in range(len(vectors), len(rows)))
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_bucket_plan_keeps_its_recall(spark, monkeypatch):
    for n in (10, 10_000, 10**6, 10**9):
        assert n * 64 * 8 / embedding_dedup.bucket_plan(n, 64) <= 2**24
    monkeypatch.setattr(embedding_dedup, "BUCKET", 64)
    pick = np.random.default_rng(5)
    vectors = []
    for _ in range(1500):  # pairs just above the threshold
        a, b = np.linalg.qr(pick.standard_normal((64, 2)))[0].T
        vectors += [a, 0.9501 * a + math.sqrt(1 - 0.9501**2) * b]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got.collect()) == [
        (i, 1, i - i % 2) for i in range(3000)]
