"""Spelling variants: words one edit apart, and the more frequent form that each stands for.

Two words that are one edit apart share their first half or their last half, so only words that
share one are brought together. They are then scanned as one sorted list: neighbours share a
prefix, for which the edit matrix is worked out once, and a stretch of the list is skipped as soon
as its shared prefix is more than one edit away.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.llm.common import each_text, stage

MIN_LENGTH = 5
MIN_COUNT = 3
MORE_FREQUENT = 2  # a word's form occurs at least so many times as often
FLUSH = 400_000  # different words that a task counts before it passes the counts on
TILE = 20_000  # most words of one half that are scanned together
STEP = 20_000  # rows of the sorted list that are looked up at once
#: Latin-1 bytes to lower-case A-Z; everything but letters and U+00C0 to U+00FF becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The text's runs of letters of at least MIN_LENGTH, A-Z in lower case, as Latin-1 bytes."""
    return [w for w in text.encode("latin-1", "replace").translate(LETTERS).split() if len(w) >= MIN_LENGTH]


def _count_words(batches):
    counts: Counter = Counter()

    def rows():
        return pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in each_text(batch.column("text")):
            counts.update(words_of(text))
            if len(counts) > FLUSH:
                yield rows()
                counts.clear()
    yield rows()


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that occur MIN_COUNT times.

    A word is a run of letters (A to Z in either case, and U+00C0 to U+00FF as written) of at least
    MIN_LENGTH. Missing texts have none.
    """
    return (docs.select("text").mapInArrow(_count_words, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def near_in_list(letters: np.ndarray, size: np.ndarray, shared: np.ndarray, ask: np.ndarray):
    """Pairs (asking row, other row) of a sorted list that are exactly one edit apart.

    ``letters`` has the words' code points, padded with zeros; ``shared`` says how many each word
    shares with the one before it, -1 where another list begins. Every asking word walks down its
    list by stretches [low, high) that share ``depth`` letters, with the three cells of the edit
    matrix around the diagonal.
    """
    n, width = letters.shape
    padded = np.zeros((n, width + 3), letters.dtype)
    padded[:, 1:width + 1] = letters  # column k + 1 has letter k
    begins = np.flatnonzero(shared < 0)
    own = np.searchsorted(begins, ask, "right") - 1
    low, high = begins[own], np.append(begins, n)[own + 1]
    cells = np.tile(np.array([2, 0, 1], "i1"), (len(ask), 1))
    found = []
    for depth in range(width + 1):
        # The word that ends here stands first in its stretch.
        ends = size[low] == depth
        apart = size[ask] - depth
        hit = np.flatnonzero(ends & (np.abs(apart) <= 1))
        hit = hit[cells[hit, apart[hit] + 1] == 1]
        found.append((ask[hit], low[hit]))
        if depth == width:
            break
        # Go on to the stretches that share one letter more.
        starts = np.flatnonzero(shared <= depth)
        first = np.searchsorted(starts, low + ends)
        children = np.searchsorted(starts, high) - first
        parent = np.repeat(np.arange(len(ask)), children)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(children) - children - first, children)
        low, high, ask, old = starts[child], np.append(starts, n)[child + 1], ask[parent], cells[parent]
        letter = letters[low, depth]
        before = np.minimum(old[:, 0] + (letter != padded[ask, depth]), old[:, 1] + 1)
        same = np.minimum(np.minimum(old[:, 1] + (letter != padded[ask, depth + 1]), old[:, 2] + 1), before + 1)
        after = np.minimum(old[:, 2] + (letter != padded[ask, depth + 2]), same + 1)
        cells = np.minimum(np.stack([before, same, after], 1), 2).astype("i1")
        close = cells.min(1) < 2
        ask, low, high, cells = ask[close], low[close], high[close], cells[close]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _scan_lists(table: pa.Table) -> pa.RecordBatch:
    """Scan whole lists, sorted by tile and key: per word its near words and the most frequent one."""
    tile, backward, half, short, share, whole, n = (
        table.column(c).to_numpy() for c in ("tile", "backward", "half", "short", "share", "whole", "n"))
    key = table.column("key").combine_chunks()
    size = pc.utf8_length(key).to_numpy().astype("i8")
    points = np.frombuffer("".join(key.to_pylist()).encode("utf-32-le"), "<u4")
    letters = np.zeros((len(size), size.max()), "u4")
    letters[np.arange(size.max()) < size[:, None]] = points
    differs = np.column_stack([letters[1:] != letters[:-1], np.ones(len(size) - 1, bool)])
    shared = np.r_[-1, np.where(tile[1:] == tile[:-1], differs.argmax(1), -1)]
    rows = [near_in_list(letters, size, shared, np.arange(at, min(at + STEP, len(size))))
            for at in range(0, len(size), STEP)]
    a, b = (np.concatenate(side) for side in zip(*rows))
    # Longer words that are near each other meet in their own lists, and pairs of one share in its own tile.
    good = (np.minimum(size[a], size[b]) == short[a]) & (whole[a] | (share[a] != share[b]))
    # Pairs that share both halves count where they share the first.
    back = np.flatnonzero(backward[a] & good)
    tail = np.arange(1, half.max() + 1)
    ends = [letters[x[back][:, None], np.maximum(size[x[back]][:, None] - tail, 0)] for x in (a, b)]
    good[back] = ((ends[0] != ends[1]) & (tail <= half[a[back]][:, None])).any(1)
    a, b = a[good], b[good]
    word = pc.if_else(pa.array(backward), pc.utf8_reverse(key), key)
    rank = pc.rank(word, tiebreaker="dense").to_numpy().astype("i8")
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]][:len(a)])
    return pa.RecordBatch.from_arrays(
        [word.take(pa.array(a[first])), pa.array(np.diff(np.r_[first, len(a)])), pa.array(n[b[first]]),
         word.take(pa.array(b[first]))], names=["word", "n_near", "near_n", "near"])


def _scan(batches):
    """Scan each task's lists; a list that an Arrow batch cuts is held until it is whole."""
    kept = []
    for batch in batches:
        if batch.num_rows:
            kept.append(pa.Table.from_batches([batch]))
            if sum(map(len, kept)) < TILE:
                continue
            table = pa.concat_tables(kept)
            tile = table.column("tile").to_numpy()
            whole = int(np.searchsorted(tile, tile[-1]))
            if whole:
                yield _scan_lists(table.slice(0, whole))
            kept = [table.slice(whole)]
    if kept:
        yield _scan_lists(pa.concat_tables(kept))


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near ones: ``n_near``, their number, and ``near_n`` and ``near``, the most frequent.

    A word of length m looks for words of length m and m + 1 in the lists of length m, and for
    those of length m - 1 in the lists of that length. More than TILE words with the same half are
    dealt into shares that are scanned two by two. Ties go to the word that sorts first.
    """
    length = F.char_length("word")
    lists = (words.withColumn("short", F.explode(F.array(length, length - 1))).where(F.col("short") >= MIN_LENGTH)
             .withColumn("half", (F.col("short") / 2).cast("int"))
             .withColumn("backward", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("key", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))
             .withColumn("common", F.when(F.col("backward"), F.col("short") - F.col("half")).otherwise(F.col("half")))
             .withColumn("list", F.xxhash64("short", "backward", F.substring("key", F.lit(1), F.col("common")))))
    sizes = lists.groupBy("list").count().where("count > 1").select("list", F.ceil(F.col("count") / TILE).alias("shares"))
    tiles = (lists.join(sizes, "list")
             .withColumn("share", F.pmod(F.xxhash64("word"), F.col("shares")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
             .select(F.xxhash64("list", F.least("share", "other"), F.greatest("share", "other")).alias("tile"),
                     (F.col("share") == F.col("other")).alias("whole"), "share", "key", "backward", "half", "short", "n"))
    found = (tiles.repartition("tile").sortWithinPartitions("tile", "key")
             .mapInArrow(_scan, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct(-F.col("near_n"), F.col("near").alias("near")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("near_n").alias("near_n"), best.alias("best"))
            .select("word", "n_near", "near_n", F.col("best.near").alias("near")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every word with a ``form``.

    Each round doubles the part of the chain that is behind a word, so chains of any length end
    after few rounds. Forms grow more frequent along a chain, so there are no circles.
    """
    ahead = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = ahead.join(further, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return ahead
        ahead = stage(joined.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts with its near words and the form that it is probably a variant of.

    Two words are near if exactly one inserted, deleted or replaced letter is between them. A
    word's ``form`` is its most frequent near word, if that occurs MORE_FREQUENT times as often or
    more; ``root`` is the last form reached from it, the word itself if it has none. ``n`` and
    ``form_n`` are the occurrences, ``n_near`` counts the near words.
    """
    words = stage(vocabulary(docs), "vocabulary")
    known = stage(words.join(near_words(words), "word", "left")
                  .withColumn("variant", F.coalesce(F.col("near_n") >= MORE_FREQUENT * F.col("n"), F.lit(False)))
                  .select("word", F.when(F.col("variant"), F.col("near")).alias("form"), "n",
                          F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                          F.when(F.col("variant"), F.col("near_n")).alias("form_n")), "near-words")
    return (known.join(roots(known.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
