"""Benchmark passages inside documents, found by SimHash of item-sized windows.

Every window of a document gets a 64-bit fingerprint from the votes of its words. Window sums
are built by doubling, so all windows of a size cost a few additions of byte vectors. An index
over bit ranges finds every item fingerprint within the chosen number of bits; the passage is
then compared exactly, by the weighted similarity of five-word shingles.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.llm.common import each_text, stage

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_BITS = 5
ITEMS_AT_ONCE = 20_000  # items are searched in blocks of so many, each in its own pass
SIZES = [s for k in range(8) for s in sorted({1 << k, 3 << k >> 1})]  # 1, 2, 3, 4, 6, 8, 12, ... 192
WORDS_AT_ONCE = 1 << 14
BYTES_AT_ONCE = 1 << 18

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype("u8")
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(n - 1, 0), base, "u8")])


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in concatenated UTF-8 texts, and each text's end in them.

    Words are separated by ASCII white space and by the ends of texts; A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, "u8"), np.zeros(len(ends), "i8")
    space = _SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    begin = np.flatnonzero(~space & np.r_[True, space[:-1] | cut[1:-1]])
    end = np.flatnonzero(~space & np.r_[space[1:] | cut[1:-1], True]) + 1
    total = np.r_[np.uint64(0), np.cumsum((_LOWER[data] + np.uint64(1)) * _powers(_BASE, len(data)))]
    h = (total[end] - total[begin]) * _powers(_BACK, len(data))[begin]
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h, np.searchsorted(begin, ends)


def window_prints(words: np.ndarray, sizes: list[int]):
    """For each size in SIZES, ascending, the fingerprints of all windows of so many words."""
    known, sums = 1, np.unpackbits(words.view("u1"), bitorder="little").reshape(-1, 64)  # of a power of two
    before = sums
    for size in sizes:
        while 2 * known <= size:
            n = max(len(sums) - known, 0)
            before, sums, known = sums, sums[:n] + sums[known:known + n], 2 * known
        votes = sums
        if size > known:  # half as much again
            n = max(len(words) - size + 1, 0)
            votes = sums[:n] + before[known:known + n]
        yield size, np.packbits(votes > size // 2, axis=1, bitorder="little").view("<u8").ravel()


@dataclass
class Items:
    """Benchmark items ready for the search: words, shingle weights and indexed fingerprints."""

    ids: list
    words: list[np.ndarray]
    weights: dict[int, float]  # of shingles that several texts of the benchmark have
    anchors: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by size: prints, item, offset
    tables: dict[int, list[tuple[np.ndarray, np.ndarray]]]  # by size and bit range: first anchor of a key, order


def shingles(words: np.ndarray) -> Counter:
    """Hashes of every five neighbouring words, or of all words if there are fewer, with their counts."""
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    return Counter(sum((words[i:i + n] * p for i, p in enumerate(_powers(_BASE, size))), np.zeros(n, "u8"))
                   .view("i8").tolist()) if size else Counter()


def _words(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), "u1")
    return word_hashes(data, np.array([len(data)]))[0]


def _ranges(max_bits: int) -> list[tuple[int, int]]:
    cuts = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    return list(zip(cuts, cuts[1:]))


def _key(prints: np.ndarray, a: int, b: int) -> np.ndarray:
    return (prints >> np.uint64(a) & np.uint64((1 << (b - a)) - 1)).astype("i8")


def anchor_windows(words: int) -> set[tuple[int, int]]:
    """(size, offset) of the windows by which an item of so many words is looked up.

    Two windows nearly as long as the item start and end with it. The others lie side by side in
    its middle, one more than the words that can be changed, added or left out there before the
    similarity falls below MIN_SIMILARITY. One of them is therefore whole in every such passage.
    """
    def fitting(n):
        return max(s for s in SIZES if s <= max(n, 1))

    size = fitting(words)
    lost = lost_words(words)
    edge = min(lost, SHINGLE_WORDS - 2)  # a change nearer to an end costs fewer shingles
    pieces = lost // (SHINGLE_WORDS - 1) + 1
    room = (words - 2 * edge) // pieces
    return {(size, 0), (size, words - size), *((fitting(room), edge + k * room) for k in range(pieces))}


def prepare(ids: list, texts: list[str], max_bits: int = MAX_BITS, shared: dict[int, int] | None = None) -> Items:
    """Index items by the fingerprints of some of their windows.

    ``shared`` has the number of texts for each shingle that several texts of the benchmark
    have; such a shingle weighs less. Items without words are left out.
    """
    found = [(i, w) for i, w in zip(ids, map(_words, texts)) if len(w)]
    anchors: dict[int, list] = {}
    for k, (_, w) in enumerate(found):
        for size, offset in sorted(anchor_windows(len(w))):
            (_, p), = window_prints(w[offset:offset + size], [size])
            anchors.setdefault(size, []).append((p[0], k, offset))
    columns = {s: tuple(np.array(c, t) for c, t in zip(zip(*v), ("u8", "i8", "i8"))) for s, v in anchors.items()}
    tables = {}
    for size, (prints, _, _) in columns.items():
        tables[size] = []
        for a, b in _ranges(max_bits):
            key = _key(prints, a, b)
            order = np.argsort(key, kind="stable")
            tables[size].append((np.searchsorted(key[order], np.arange((1 << (b - a)) + 1)), order))
    return Items([i for i, _ in found], [w for _, w in found],
                 {s: 1 / n for s, n in (shared or {}).items()}, columns, tables)


def similarity(items: Items, item: int, passage: np.ndarray) -> float:
    """Weighted Jaccard similarity of an item's and a passage's shingles, repeats included.

    Shingles that the item doesn't have weigh as much as the item's own on average, so a changed
    word counts the same whether or not other items repeat the text.
    """
    a, b = shingles(items.words[item]), shingles(passage)
    known = {s: items.weights.get(s, 1.0) for s in a}
    mean = sum(n * known[s] for s, n in a.items()) / a.total()
    weight = lambda counts: sum(n * known.get(s, mean) for s, n in counts.items())
    return weight(a & b) / weight(a | b)


def lost_words(words: int) -> int:
    """Words that a passage may have more or fewer than an item of so many words, still being similar enough."""
    return int(max(words - SHINGLE_WORDS + 1, 0) * (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) + 1e-9)


def best_stretch(items: Items, item: int, words: np.ndarray, begin: int, start: int, end: int,
                 min_similarity: float) -> tuple[float, int]:
    """Similarity and first word of the best passage about as long as an item and near ``begin``.

    A word added or left out moves the passage's end, or its beginning if the item was found by a
    window behind that word. Each is tried in turn, unless the passage is far from similar.
    """
    size, slack = len(items.words[item]), lost_words(len(items.words[item]))

    def best(stretches):
        return max((similarity(items, item, words[max(a, start):min(b, end)]), -max(a, start), b) for a, b in stretches)

    value, first, to = best([(begin, begin + size)])
    if min_similarity / 2 <= value < 1 and slack:
        value, first, to = best([(begin, to + k) for k in range(-slack, slack + 1)])
        value, first, to = best([(begin + k, to) for k in range(-slack, slack + 1)])
    return value, -first


def find(items: Items, words: np.ndarray, ends: np.ndarray, max_bits: int = MAX_BITS,
         min_similarity: float = MIN_SIMILARITY) -> dict[tuple[int, int], tuple[float, int]]:
    """Best match of each (text, item): similarity and the passage's first word in the text."""
    best: dict[tuple[int, int], tuple[float, int]] = {}
    sizes = sorted(items.anchors)
    longest = max(sizes, default=0)
    starts = np.r_[0, ends[:-1]]
    seen = set()
    for at in range(0, len(words), WORDS_AT_ONCE):
        part = words[at:at + WORDS_AT_ONCE + longest - 1]
        for size, prints in window_prints(part, sizes):
            prints = prints[:WORDS_AT_ONCE]
            known, item, offset = items.anchors[size]
            for (a, b), (first, order) in zip(_ranges(max_bits), items.tables[size]):
                key = _key(prints, a, b)
                window = np.flatnonzero((first[1:] > first[:-1])[key])
                for nth in range(int(np.diff(first).max())):  # one anchor of the key after another
                    window = window[first[key[window]] + nth < first[key[window] + 1]]
                    anchor = order[first[key[window]] + nth]
                    near = np.bitwise_count(prints[window] ^ known[anchor]) <= max_bits
                    inside, anchor = window[near] + at, anchor[near]
                    seen.update(zip((inside - offset[anchor]).tolist(), inside.tolist(), item[anchor].tolist()))
    for begin, inside, k in seen:
        text = int(np.searchsorted(ends, inside, side="right"))
        value, begin = best_stretch(items, k, words, begin, int(starts[text]), int(ends[text]), min_similarity)
        first = begin - int(starts[text])
        known_value, known_first = best.get((text, k), (min_similarity, np.inf))
        if (value, -first) > (known_value, -known_first):
            best[text, k] = (value, first)
    return best


def _matches(texts: pa.Array, items: Items, max_bits: int, min_similarity: float):
    """(row, item, similarity, first word) of all matches in an Arrow array of texts."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    before = np.r_[0, np.cumsum(sizes, dtype="i8")]
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(before, before[row] + BYTES_AT_ONCE, side="right")) - 1)
        data = np.frombuffer("".join(each_text(texts[row:to])).encode("utf-8"), "u1")
        words, ends = word_hashes(data, before[row + 1:to + 1] - before[row])
        for (text, k), (value, first) in sorted(find(items, words, ends, max_bits, min_similarity).items()):
            yield row + text, items.ids[k], value, first
        row = to


def _item_shingles(batches):
    """(block, text, shingle) of the different shingles of each item; equal words are one text."""
    for batch in batches:
        for block, text in zip(batch.column("block").to_pylist(), each_text(batch.column("text"))):
            words = _words(text)
            found = np.array(list(shingles(words)), "i8")
            key = int.from_bytes(blake2b(words.tobytes(), digest_size=8).digest(), "little", signed=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), block, "i8")), pa.array(np.full(len(found), key, "i8")), pa.array(found)],
                names=["block", "words", "shingle"])


def _item_blocks(benchmark: DataFrame, at_once: int, max_bits: int):
    """The benchmark's items, ready for the search, in blocks of bounded size, by hash of the item.

    Shingles are counted over the different texts of the whole benchmark, so the blocks don't
    change any similarity.
    """
    known = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    blocks = max(1, -(-known.count() * 5 // (at_once * 4)))  # a fifth less for uneven hashes
    known = known.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    rows = stage(known.mapInArrow(_item_shingles, "block long, words long, shingle long"), "item-shingles")
    counts = (rows.select("words", "shingle").distinct().groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
              .where("texts > 1"))
    shared = stage(rows.select("block", "shingle").distinct().join(counts, "shingle"), "shared-shingles")
    for block in range(blocks):
        items = known.where(F.col("block") == block).collect()
        weights = shared.where(F.col("block") == block).select("shingle", "texts").toArrow()
        yield prepare([r["item_id"] for r in items], [r["text"] for r in items], max_bits,
                      dict(zip(*(weights.column(c).to_pylist() for c in ("shingle", "texts")))))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, max_bits: int = MAX_BITS,
                      min_similarity: float = MIN_SIMILARITY, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Every (document, item) pair where the document holds the item or a close variant of it.

    Columns: doc_id, item_id, similarity and first_word, the number of words before the best
    passage. Whole texts are searched and none is shuffled. Missing and empty texts match
    nothing; repeated documents and items repeat their matches.
    """
    found = None
    for items in _item_blocks(benchmark, at_once, max_bits):
        def search(batches, items=items):
            for batch in batches:
                doc = batch.column("doc_id")
                rows = list(_matches(batch.column("text"), items, max_bits, min_similarity))
                row, item, value, first = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [doc.take(pa.array(row, pa.int64())), pa.array(item, pa.int64()),
                     pa.array(value, pa.float64()), pa.array(first, pa.int64())],
                    names=["doc_id", "item_id", "similarity", "first_word"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            search, "doc_id long, item_id long, similarity double, first_word long")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_bits: int = MAX_BITS,
                      min_similarity: float = MIN_SIMILARITY, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    def without(items: Items):
        @F.arrow_udf("boolean")
        def clean(texts: pa.Array) -> pa.Array:
            keep = np.ones(len(texts), bool)
            keep[[m[0] for m in _matches(texts, items, max_bits, min_similarity)]] = False
            return pa.array(keep)

        return clean("text")

    for items in _item_blocks(benchmark, at_once, max_bits):
        docs = docs.where(without(items))
    return docs
