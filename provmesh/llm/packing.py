"""Packing documents into fixed-length token sequences.

Documents are tokenised and cut into pieces of at most one sequence. The packing itself never
looks at documents: it works on the histogram of piece lengths (one count per possible
length, whatever the corpus size) and yields packing patterns with counts. Pieces then find
their place in a pattern by their rank among the pieces of the same length.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from provmesh.llm.common import each_text, stage

END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 4096
CACHED_WORDS = 500_000

# A token never spans a letter followed by one of these signs, so a space may be put between them.
SIGN_AFTER_LETTER = re.compile(r"(?<=[a-z])[!-/:-@\[-^`{-~]")
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LATIN_WORD = re.compile("[a-zß-öø-ÿ]+")  # nothing to normalise or split
# Lower-case text of these signs has no others that could belong to a run of signs.
PLAIN = (SIGNS + "\n abcdefghijklmnopqrstuvwxyz0123456789ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ").encode("latin-1")
# The vocabulary writes each byte as a visible character.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
AS_VISIBLE = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = PIECES + ", sequence_id long, offset long"


def spaced(text: str) -> str:
    """Lower-case text with spaces put between words and the signs after them, where that changes no token."""
    try:
        plain = not text.encode("latin-1").translate(None, PLAIN)
    except UnicodeEncodeError:
        plain = False
    if not plain:
        return SIGN_AFTER_LETTER.sub(r" \g<0>", text)
    found = [s for s in SIGNS if s in text]
    for s in found:
        text = text.replace(s, "\0" + s)
    for s in found:  # a run of signs stays together
        text = text.replace(s + "\0", s)
    return text.replace(" \0", " ").replace("\0", " ")


class _Words(dict):
    """Token ids of words, found out when a word is first asked for."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if LATIN_WORD.fullmatch(word):
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(AS_VISIBLE)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit integers, with a memory of words seen.

    The vocabulary ignores case and drops white space, so a text's ids are the ids of its
    space-separated words in a row and each distinct word is tokenised once.
    """

    _loaded: dict[str, "WordTokenizer"] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = _Words(self.tokenizer)

    @classmethod
    def load(cls, path: str) -> "WordTokenizer":
        """One tokenizer per worker process, so that tasks share the words seen."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def ids(self, text: str) -> bytes:
        if "<|" in text:  # may hold a special token, which is case-sensitive
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.known) > CACHED_WORDS:
            self.known = _Words(self.tokenizer)
        text = text.replace("Σ", "σ").lower()  # no word-final form of sigma
        return b"".join(map(self.known.__getitem__, spaced(text).replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every document's tokens cut into full sequences and one shorter rest.

    A document is its ids followed by the end-of-document id; missing text counts as empty, so
    every document has at least one token. Reads ``doc_id`` and ``text``, ignores other columns.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches):
        tokenizer = WordTokenizer.load(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), each_text(batch.column("text"))):
                ids = tokenizer.ids(text) + end
                n = len(ids) // 4
                rows += [(doc, s, min(size, n - s), zlib.crc32(ids[4 * s:4 * (s + size)]), n)
                         for s in range(0, n, size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns as (count, lengths) that hold every length of the histogram.

    Lengths are placed longest first. A length goes to packs that it fills exactly, else to the
    shortest pack so far, and fills new packs when none has room. Equal packs are handled
    together as one pattern with a count, so the work depends on the number of different
    lengths and not on the number of documents.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by tokens held
    shortest: list[int] = []  # heap of the keys of packs

    def put(held: int, count: int, lengths: tuple[int, ...]) -> None:
        if not packs[held]:
            heappush(shortest, held)
        packs[held].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while shortest and not packs[shortest[0]]:
                heappop(shortest)
            held = size - length
            if not packs.get(held):
                held = shortest[0] if shortest and shortest[0] + length <= size else None
            if not held:
                each = size // length
                if left >= each:
                    put(each * length, left // each, (length,) * each)
                if left % each:
                    put(left % each * length, 1, (length,) * (left % each))
                break
            count, lengths = packs[held].pop()
            used = min(count, left)
            if count > used:
                packs[held].append((count - used, lengths))
            put(held + length, used, lengths + (length,))
            left -= used
    return [p for held in sorted(packs, reverse=True) for p in packs[held]]


def _slots(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length, its places in rank order: first rank, first sequence id and offset."""
    slots, taken, sequence = defaultdict(list), defaultdict(int), 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            slots[length].append((taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return {k: tuple(np.array(v, "i8").T) for k, v in slots.items()}


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH, spread: int | None = None) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    Pieces of one length are ranked in ``spread`` shares (default: the shuffle partitions), so
    that a length that many pieces have does not meet in one task. Which of several equal
    pieces gets which place is decided by share, document and start. An empty input gives an
    empty result.
    """
    spark = pieces.sparkSession
    shares = spread or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
    counts = shared.groupBy("length", "share").count()
    histogram = {r["length"]: r["n"]
                 for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(shortest_pack_first(histogram, size))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "start")
    ranked = (shared.withColumn("rank", F.row_number().over(within) - 1)
              .join(first, ["length", "share"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("rank") + F.col("first")).alias("rank")))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), "i8"), np.zeros(len(rank), "i8")
            for one in np.unique(length):
                at = np.flatnonzero(length == one)
                ranks, sequences, offsets = slots[int(one)]
                slot = np.searchsorted(ranks, rank[at], side="right") - 1
                sequence[at] = sequences[slot] + rank[at] - ranks[slot]
                offset[at] = offsets[slot]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + [pa.array(sequence), pa.array(offset)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return ranked.mapInArrow(place, PLACED)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise, cut and pack documents: one row per piece with its sequence and offset."""
    return pack(stage(token_pieces(docs, tokenizer_path, size), "token-pieces"), size)
