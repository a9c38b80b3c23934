"""Language identification by cross-parsing entropy.

Per language, the suffix automaton of a sample of its text knows every substring of the sample.
A document is parsed greedily into the longest substrings each automaton knows; the language
that needs the fewest phrases, for the size of its sample, wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from provmesh.llm.common import each_text

DOCS_PER_LANGUAGE = 80  # most labelled texts that a language is learned from
CHARS_PER_LANGUAGE = 40_000  # no further text is added from here on
LONG = 4_000  # longer texts are only used where shorter ones are too few
LONGEST = 100_000  # longer texts are never used to learn
SYMBOLS = 64  # 0: unknown letter, 1: anything between words, then the most frequent letters
PIECE = 512  # texts are parsed in pieces of so many symbols, side by side
CHARS_AT_ONCE = 1 << 19
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions (state, symbol) -> state of the automaton of all substrings; 0 is none, 1 the root."""
    nexts: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for c in symbols:
        now = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(1)
        at = last
        while at and c not in nexts[at]:
            nexts[at][c] = now
            at = link[at]
        if at:
            to = nexts[at][c]
            if length[to] == length[at] + 1:
                link[now] = to
            else:  # split the state: its shorter substrings also end here
                copy = len(nexts)
                nexts.append(dict(nexts[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[now] = copy
                while at and nexts[at].get(c) == to:
                    nexts[at][c] = copy
                    at = link[at]
        last = now
    table = np.zeros((len(nexts), SYMBOLS), "i4")
    for state, steps in enumerate(nexts):
        table[state, list(steps)] = list(steps.values())
    return table


@dataclass
class Languages:
    """Automata of all languages in one table, and the symbol of each character."""

    names: list[str]
    symbols: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    sizes: np.ndarray

    def encode(self, text: str) -> np.ndarray:
        """The text's symbols, with one separator for each run of other characters."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        s = self.symbols[np.minimum(codes, len(self.symbols) - 1)]
        return s[(s != 1) | np.r_[True, s[:-1] != 1]]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases (text, language) of encoded texts."""
        counts = np.zeros((len(texts), len(self.names)), "i8")
        pieces = [(i, t[a:a + PIECE]) for i, t in enumerate(texts) for a in range(0, len(t), PIECE)]
        pieces.sort(key=lambda p: -len(p[1]))
        if not pieces:
            return counts
        lengths = np.array([len(p) for _, p in pieces])
        grid = np.zeros((lengths[0], len(pieces)), "u1")
        for k, (_, p) in enumerate(pieces):
            grid[:len(p), k] = p
        state = np.repeat(self.roots[:, None], len(pieces), axis=1)
        found = np.ones(state.shape, "i4")
        flat = self.table.ravel()
        for step, alive in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]))):
            symbol = grid[step, :alive]
            to = flat[state[:, :alive] * SYMBOLS + symbol]
            new = to == 0
            found[:, :alive] += new
            again = flat[self.roots[:, None] * SYMBOLS + symbol]
            state[:, :alive] = np.where(new, np.where(again == 0, self.roots[:, None], again), to)
        np.add.at(counts, [i for i, _ in pieces], found.T)
        return counts

    def predict(self, texts: Iterable[str]) -> tuple[list[str], list[float]]:
        """Language and confidence of each text; texts without letters are unknown."""
        names, scores, group, chars = [], [], [], 0
        for text in chain(texts, [None]):
            if text is not None:
                group.append(text)
                chars += len(text)
                if chars < CHARS_AT_ONCE:
                    continue
            costs = self.phrases([self.encode(t) for t in group]) * np.log2(self.sizes)
            for t, cost in zip(group, costs):
                name, score = UNKNOWN, 0.0
                if len(cost) and any(map(str.isalpha, t)):
                    order = np.argsort(cost, kind="stable")
                    name, score = self.names[order[0]], 1.0
                    if len(order) > 1:
                        score = float(cost[order[1]] / (cost[order[0]] + cost[order[1]]))
                names.append(name)
                scores.append(score)
            group, chars = [], 0
        return names, scores


def learn(samples: dict[str, str]) -> Languages:
    """Build the automata from a sample of text per language."""
    letters = Counter(c for t in samples.values() for c in t.lower() if c.isalpha())
    number = {c: k for k, (c, _) in enumerate(letters.most_common(SYMBOLS - 2), 2)}
    symbols = np.array([number.get(chr(c).lower(), 0) if chr(c).isalpha() else 1 for c in range(1 << 16)] + [0], "u1")
    names = sorted(samples)
    known = Languages(names, symbols, np.zeros((0, SYMBOLS), "i4"), np.zeros(0, "i8"), np.zeros(0))
    tables, roots, start, sizes = [], [], 0, []
    for name in names:
        encoded = known.encode(samples[name].lower()).tolist()
        table = suffix_automaton(encoded)
        tables.append(np.where(table > 0, table + start, 0).astype("i4"))
        roots.append(start + 1)
        start += len(table)
        sizes.append(len(encoded) + 2)
    if names:
        known = Languages(names, symbols, np.concatenate(tables), np.array(roots, "i8"), np.array(sizes, float))
    return known


def train(docs: DataFrame, docs_each: int = DOCS_PER_LANGUAGE, chars_each: int = CHARS_PER_LANGUAGE) -> Languages:
    """Learn from whole labelled texts: per language at most ``docs_each``, until they have ``chars_each`` characters.

    Texts are chosen by their hash among the different ones of a language.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL").select(
        "lang", "doc_id", "text", F.xxhash64("text").alias("hash"), F.length("text").alias("chars"))
    order = Window.partitionBy("lang").orderBy(F.col("chars") > LONG, "hash")
    before = F.coalesce(F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = (known.where(F.col("chars").between(1, LONGEST)).groupBy("lang", "hash", "chars").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= docs_each)
              .withColumn("before", before).where(F.col("before") < chars_each).select("lang", "doc_id", "hash"))
    rows = known.join(F.broadcast(chosen), ["lang", "doc_id", "hash"]).select("lang", "hash", "text").distinct().collect()
    samples: dict[str, list[str]] = {}
    for r in sorted(rows):
        samples.setdefault(r["lang"], []).append(r["text"])
    return learn({k: "\n".join(v) for k, v in samples.items()})


def identify(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text.

    Missing texts, texts without letters, and all texts if no language was learned are ``und``.
    """

    def predict(batches):
        for batch in batches:
            names, scores = languages.predict(each_text(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
