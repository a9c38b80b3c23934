"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are compared in buckets that agree on two of five bit ranges; any two within
three bits share such a bucket. Inside a bucket the comparison is bit-sliced: bit planes are
stored vertically, 64 fingerprints to a word, so one logical operation updates 64 distances.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.llm.common import each_text, stage
from provmesh.operators.networks import components

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
TILE = 2048  # most fingerprints of one bucket that are compared with each other in one go
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """The majority bits of the hashes of all word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # A-Z and ASCII white space only
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(words_each)))] or [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    votes = np.zeros(64, "i8")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        votes += np.unpackbits(part.view("u1"), bitorder="little").reshape(-1, 64).sum(0, dtype="i8")
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every document; missing text is empty."""

    def add(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, words_each) for t in each_text(batch.column("text"))], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add, "doc_id long, fingerprint long")


def close_pairs(prints: np.ndarray, first: np.ndarray, end: np.ndarray, max_bits: int):
    """Index pairs i < j with at most ``max_bits`` differing bits, for j in [first[i], end[i]).

    Each comparison unit is one fingerprint against one word of 64 others. Carry-save counters
    add up its 64 distances plane by plane; they start so high that they overflow exactly when
    a distance exceeds the limit. Units whose distances have all overflowed are abandoned.
    """
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, "u8")
    padded[:n] = prints
    bits = np.unpackbits(padded.view("u1"), bitorder="little").reshape(-1, 64)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    low = np.maximum(first, np.arange(n) + 1)
    words = np.where(end > low, (end - 1) // 64 - low // 64 + 1, 0)
    row = np.repeat(np.arange(n), words)
    word = np.arange(len(row)) - np.repeat(np.cumsum(words) - words, words) + np.repeat(low // 64, words)
    from_bit = np.clip(low[row] - 64 * word, 0, 63).astype("u8")
    to_bit = np.clip(end[row] - 64 * word, 1, 64).astype("u8")
    over = ~((FULL << from_bit) & (FULL >> (np.uint64(64) - to_bit)))  # lanes outside the range
    width = max_bits.bit_length()
    start = (1 << width) - 1 - max_bits
    counters = [np.full(len(row), FULL if start >> k & 1 else 0, "u8") for k in range(width)]
    for bit in range(64):
        carry = planes[bit][word] ^ (np.uint64(0) - (prints[row] >> np.uint64(bit) & np.uint64(1)))
        for k in range(width):
            carry, counters[k] = counters[k] & carry, counters[k] ^ carry
        over |= carry
        if bit % 8 == 7:
            alive = over != FULL
            row, word, over = row[alive], word[alive], over[alive]
            counters = [c[alive] for c in counters]
    unit, lane = np.nonzero(np.unpackbits((~over).view("u1"), bitorder="little").reshape(-1, 64))
    return row[unit], word[unit] * 64 + lane


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n items the smallest item that the pairs connect it with."""
    label = np.arange(n)
    while len(i):
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]
    while (label[label] != label).any():
        label = label[label]
    return label


def _links_of_tiles(max_bits: int):
    """Compare the rows of each tile, which arrive together; yield one link per connected row."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        tile, side, node, prints = (table.column(c).to_numpy() for c in ("tile", "side", "node", "fingerprint"))
        n = len(tile)
        start = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
        size = np.diff(np.r_[start, n])
        end = np.repeat(start + size, size)
        # Rows of the first side are compared with the second; a tile of one side with itself.
        second = np.repeat(start + np.add.reduceat(1 - side, start), size)
        first = np.where((side == 0) & (second < end), second, np.where(side == 0, 0, end))
        i, j = close_pairs(prints.view("u8"), first, end, max_bits)
        label = smallest_reachable(n, i, j)
        linked = np.flatnonzero(label != np.arange(n))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])],
                                          names=["a", "b"])

    def run(batches):
        kept = []
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.concat_tables([*kept, pa.Table.from_batches([batch])])
            tile = table.column("tile").to_numpy()
            whole = int(np.searchsorted(tile, tile[-1]))  # rows before the last, perhaps unfinished tile
            if whole:
                yield compare(table.slice(0, whole))
            kept = [table.slice(whole)]
        for table in kept:
            yield compare(table)

    return run


def close_links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between nodes that connect all fingerprints within ``max_bits`` bits.

    ``classes`` has one row per different fingerprint with its ``node`` (rows without one are
    left out). Within a bucket the
    links are a spanning forest, not all pairs. A bucket with more than TILE fingerprints is
    split into shares, and every pair of shares becomes a tile of its own.
    """
    ranges = max_bits + 2
    cuts = [64 * k // ranges for k in range(ranges + 1)]
    bits = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
            for a, b in zip(cuts, cuts[1:])]
    keys = [F.xxhash64(F.lit(k), bits[a], bits[b]) for k, (a, b) in enumerate(combinations(range(ranges), 2))]
    buckets = classes.where("node IS NOT NULL").select("node", "fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    sizes = (buckets.groupBy("bucket").count().where("count > 1")
             .select("bucket", F.ceil(F.col("count") / TILE).alias("shares")))
    share = F.pmod(F.xxhash64("fingerprint", F.lit(7)), F.col("shares"))
    tiles = (buckets.join(sizes, "bucket")
             .withColumn("share", share)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
             .select(F.xxhash64("bucket", F.least("share", "other"), F.greatest("share", "other")).alias("tile"),
                     (F.col("share") > F.col("other")).cast("int").alias("side"), "node", "fingerprint"))
    return (tiles.repartition("tile").sortWithinPartitions("tile", "side", "fingerprint")
            .mapInArrow(_links_of_tiles(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and groups
    follow links of links. Texts without words share fingerprint zero and so form a group.
    Equal fingerprints are compared once, whatever the number of copies. Repeated rows stay
    repeated, and a document without an id links no others.
    """
    prints = stage(fingerprints(docs, words_each), "fingerprints")
    classes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    groups = components(close_links(classes, max_bits))
    named = classes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each near-duplicate group: the one with the smallest id."""
    spare = stage(near_duplicates(docs, words_each, max_bits).where("doc_id <> component_id")
                  .select("doc_id"), "near-duplicates")
    return docs.join(spare, "doc_id", "left_anti")
