"""Fingerprints, near duplicates, benchmark passages and boilerplate lines on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from provmesh.llm import decontamination, fingerprints, line_dedup, near_dedup

DOCS = "doc_id long, text string, source string, fingerprint string, score double"  # with clashing names


def words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


def table(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i, "s"), "x", 0.5) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


ODD = [(0, None), (1, ""), (2, " \n\t"), (3, "word"), (4, "Zwei Wörter"), (5, "a b c " * 3000), (6, "same text here"),
       (7, "same text here"), (7, "same text here"), (None, "no id at all")]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One  two THREE\nfour one two three four É"
    w = ["one", "two", "three", "four", "one", "two", "three", "four", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(7)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3.5)
    assert near_dedup.fingerprint(text) == want and near_dedup.fingerprint(" ") == 0


@pytest.mark.parametrize("tile", [2048, 16])
def test_near_duplicates_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_dedup, "TILE", tile)
    texts = list(ODD)
    for g in range(12):
        base = words(g, 300)
        for k in range(10):  # copies with a word changed here and there
            copy = list(base)
            copy[(37 * k) % 300] = "edit" if k % 3 else copy[(37 * k) % 300]
            texts.append((100 * g + 10 + k, " ".join(copy)))
    rows = near_dedup.near_duplicates(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    ids = sorted({i for i, _ in texts if i is not None})
    prints = {i: near_dedup.fingerprint(t or "") for i, t in texts}
    group = {i: i for i in ids}
    for _ in ids:
        before = dict(group)
        for a in ids:
            group[a] = min(group[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 3)
        if group == before:
            break
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == group
    kept = near_dedup.drop_near_duplicates(table(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == set(group.values()) | {None}
    assert kept.columns == table(spark, []).columns


def test_close_pairs_finds_every_pair():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 2**63, 5).astype("u8")
    flips = np.array([sum(1 << int(b) for b in pick.choice(64, k, False)) for k in pick.integers(0, 6, 200)], "u8")
    prints = np.repeat(base, 40) ^ flips
    for limit in (0, 2, 3, 5):
        i, j = near_dedup.close_pairs(prints, np.zeros(200, "i8"), np.full(200, 200), limit)
        want = {(a, b) for a in range(200) for b in range(a + 1, 200)
                if int(prints[a] ^ prints[b]).bit_count() <= limit}
        assert set(zip(i.tolist(), j.tolist())) == want


def test_edited_documents_and_close_fingerprints(spark):
    texts = [(i, " ".join(words(i, 80))) for i in range(10, 60)] + [(i, t) for i, t in ODD[:7]]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_report(table(spark, texts)).collect()}
    known, ids = dict(texts), sorted(dict(texts), reverse=True)
    assert rows.keys() == known.keys()
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, other = known[i] or "", known[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i]["n_chars"] == len(text)
    assert sum(rows[i]["near_edited"] > rows[i]["near_next"] for i in range(10, 60)) >= 48
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] == "0" * 32
    assert rows[0]["close_docs"] == 3 and rows[3]["close_docs"] is None
    assert fingerprints.fingerprint_report(table(spark, [])).count() == 0


def test_close_fingerprints_match_brute_force(spark):
    pick = random.Random(6)
    base = [pick.getrandbits(128) for _ in range(3)]
    prints = [b ^ sum(1 << k for k in pick.sample(range(128), n % 9)) for b in base for n in range(90)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    halves = lambda x: (signed(x >> 64), signed(x & (1 << 64) - 1))
    rows = spark.createDataFrame([halves(p) for p in prints], "high long, low long")
    found = {(r["high"], r["low"]): r["close_rows"] for r in fingerprints.close_fingerprints(rows, rows).collect()}
    assert found == {halves(p): sum((p ^ q).bit_count() <= 6 for q in prints) for p in prints}


def test_benchmark_passages(spark):
    item = words("item", 40)
    changed = item[:-1] + ["other"]
    filler = words("filler", 500)
    texts = ODD + [(20, " ".join(filler[:90] + item + filler[90:])), (21, "\n".join(x.upper() for x in item)),
                   (22, " ".join(filler + changed)), (23, " ".join(filler + item[:20])), (24, " ".join(filler))]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "word")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["similarity"], r["first_word"])
             for r in decontamination.benchmark_matches(table(spark, texts), items).collect()}
    assert found.keys() == {(20, 1), (21, 1), (22, 1), (3, 4)}
    assert found[20, 1] == (1.0, 90) and 0.8 <= found[22, 1][0] < 1
    clean = decontamination.drop_contaminated(table(spark, texts), items)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, _ in texts} - {3, 20, 21, 22}
    in_blocks = decontamination.benchmark_matches(table(spark, texts), items, at_once=1)
    assert {(r["doc_id"], r["item_id"]) for r in in_blocks.collect()} == found.keys()
    assert decontamination.benchmark_matches(table(spark, []), items).count() == 0
    assert decontamination.benchmark_matches(table(spark, texts), items.limit(0)).count() == 0


def test_repeated_benchmark_items_are_found_with_a_changed_word(spark):
    once, often = words("once", 59), words("often", 100)
    texts = [(1, " ".join(once[:30] + ["other"] + once[31:])), (2, " ".join(often[:50] + ["other"] + often[51:]))]
    rows = [(1, " ".join(once)), (2, " ".join(once) + " "), *((3 + k, " ".join([*often, f"end{k}"])) for k in range(5))]
    items = spark.createDataFrame(rows, "item_id long, text string")
    found = [{(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in decontamination.benchmark_matches(
        table(spark, texts), items, at_once=n).collect()} for n in (100, 3)]
    assert found[0].keys() == {(1, 1), (1, 2), *((2, 3 + k) for k in range(5))}
    assert found[0] == found[1] and found[0][1, 1] == round(50 / 60, 9)


def test_every_changed_passage_of_enough_similarity_is_found():
    pick, checked = random.Random(4), 0
    for n in range(8, 180, 2):
        item = words(f"item {n}", n)
        items = decontamination.prepare([n], [" ".join(item)])
        for changes in range(1, 5):
            passage = list(item)
            for at in pick.sample(range(n), changes):
                passage[at] = "other"
            around = words("around", 30)
            text = " ".join(around + passage + around).encode()
            hashes, ends = decontamination.word_hashes(np.frombuffer(text, "u1"), np.array([len(text)]))
            if decontamination.similarity(items, 0, hashes[30:30 + n]) >= decontamination.MIN_SIMILARITY:
                checked += 1
                assert (0, 0) in decontamination.find(items, hashes, ends), (n, changes)
    assert checked > 80


def test_passages_with_added_or_left_out_words_are_found():
    for n in (44, 46, 48, 90, 150):
        item = words(f"item {n}", n)
        items = decontamination.prepare([n], [" ".join(item)])
        for at in (n // 4, n // 2, n - 9):
            for passage in (item[:at] + ["other"] + item[at:], item[:at] + item[at + 1:]):
                around = words("around", 30)
                text = " ".join(around + passage + around).encode()
                hashes, ends = decontamination.word_hashes(np.frombuffer(text, "u1"), np.array([len(text)]))
                whole = decontamination.similarity(items, 0, hashes[30:30 + len(passage)])
                if whole >= decontamination.MIN_SIMILARITY:
                    assert decontamination.find(items, hashes, ends)[0, 0] == (whole, 30), (n, at, len(passage))


def test_boilerplate_lines_go_per_site(spark):
    texts = [(i, f"All rights reserved\nown line {i}\n\n  All rights reserved ") for i in range(10)]
    texts += [(20 + i, "copied\ndocument") for i in range(5)] + [(30, "All rights reserved"), (31, None), (32, "")]
    sources = {i: "a" for i, _ in texts} | {32: None}
    texts += [(40, "All rights reserved\nelsewhere")]
    sources[40] = "b"
    rows = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(table(spark, texts, sources)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i]["text"] for i in range(3)] == [f"own line {i}\n" for i in range(3)]
    assert rows[0]["dropped_lines"] == 2
    same = {i: t for i, t in texts if i >= 20}
    assert {i: rows[i]["text"] for i in same} == same
    assert line_dedup.drop_boilerplate(table(spark, [])).count() == 0


@pytest.mark.parametrize("own", [1, 6, 10])
def test_pages_of_little_but_menu_lose_it(spark, own):
    menu = [" ".join(words(f"menu {k}", 3)) for k in range(40)]
    texts = [(i, "\n".join([*menu, " ".join([f"w{i}", *words(i, own - 1)])])) for i in range(400)]
    docs = table(spark, texts).withColumnRenamed("score", "_site").withColumnRenamed("fingerprint", "frame")
    rows = line_dedup.drop_boilerplate(docs).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t.rsplit("\n", 1)[1] for i, t in texts}
    assert rows[0]["frame"] == "x" and rows[0]["_site"] == 0.5


def test_lines_on_a_small_share_of_a_large_site_are_boilerplate(spark):
    texts = [(i, " ".join(words(i, 30)) + ("\nAll rights reserved" if i < 10 else "")) for i in range(400)]
    rows = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(table(spark, texts)).collect()}
    assert {i for i, r in rows.items() if r["dropped_lines"]} == set(range(10))


@pytest.mark.parametrize("lines", [2, 12])
def test_near_copies_keep_their_lines(spark, lines):
    article = [words(f"line {k}", 40) for k in range(lines)]
    pick, texts = random.Random(5), []
    for i in range(60):  # copies of one article with a word changed, all below the same notice
        copy = [list(line) for line in article]
        copy[pick.randrange(lines)][pick.randrange(40)] = f"edit{i}"
        texts.append((i, "\n".join(["Some notice", *(" ".join(line) for line in copy)])))
    texts += [(100 + i, "Some notice\n" + " ".join(words(i, 40))) for i in range(120)]
    rows = line_dedup.drop_boilerplate(table(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t.split("\n", 1)[1] for i, t in texts}
