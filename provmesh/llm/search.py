"""Ranked lexical search: the best documents for each query text, by weighted term frequency.

Each task holds posting lists for a stretch of documents. A list is cut into blocks of similar
documents, and a block is summarised by the greatest impact of every term in it. The summary
bounds the score of all its documents, so a block is skipped exactly when the bound is below the
query's twentieth-best score so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provmesh.llm.common import each_text, stage

TOP = 20
BLOCK = 32  # documents of one block of a posting list
CELLS = 1 << 24  # documents times terms that a task holds as one table of impacts
TERMS = 1 << 15  # different terms of the queries that are answered in one pass over the documents
SIGNS = 16  # random projections that order documents by likeness
#: Bytes of UTF-8 text with A-Z in lower case; all other ASCII than letters and digits becomes a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """The text's terms: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The queries as (item_id, terms), in blocks of at most TERMS different terms or one query."""
    block, known = [], set()
    for item, text in items.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        terms = Counter(terms_of(text or ""))
        if block and len(known | terms.keys()) > TERMS:
            yield block
            block, known = [], set()
        block.append((item, terms))
        known |= terms.keys()
    if block:
        yield block


def _count_terms(number: dict[bytes, int]):
    """Per document with terms: its length in terms, and the numbered terms with their counts."""

    def run(batches):
        for batch in batches:
            length, hits, rows = [], [], []
            for row, text in enumerate(each_text(batch.column("text"))):
                words = terms_of(text)
                length.append(len(words))
                known = [number[w] for w in words if w in number]
                hits += known
                rows.append(len(known))
            # Sorted by document and term; equal neighbours are one term of one document.
            pair, tf = np.unique(np.repeat(np.arange(len(rows)), rows) * len(number) + np.array(hits, "i8"),
                                 return_counts=True)
            row, term = np.divmod(pair, max(len(number), 1))
            offsets = pa.array(np.searchsorted(row, np.arange(len(rows) + 1)).astype("i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(term.astype("i4"))),
                 pa.ListArray.from_arrays(offsets, pa.array(tf))], names=["doc_id", "n", "terms", "counts"])

    return run


class BlockedLists:
    """Posting lists over the rows of a table of impacts (documents by terms), in blocks."""

    def __init__(self, impacts: np.ndarray):
        signs = impacts @ np.random.default_rng(5).standard_normal((impacts.shape[1], SIGNS)).astype("f4") > 0
        self.impacts = impacts
        self.order = np.lexsort(signs.T)  # documents on the same sides are neighbours
        self.summaries: dict[int, tuple] = {}

    def blocks(self, term: int, terms: np.ndarray):
        """The documents of a term's list, where its blocks start, and their greatest impacts of ``terms``."""
        if term not in self.summaries:
            docs = self.order[self.impacts[self.order, term] > 0]
            self.summaries[term] = docs, np.arange(0, len(docs), BLOCK), {}
        docs, starts, greatest = self.summaries[term]
        missing = [t for t in terms if t not in greatest]
        if missing and len(docs):
            greatest.update(zip(missing, np.maximum.reduceat(self.impacts[np.ix_(docs, missing)], starts).T))
        return docs, starts, np.array([greatest[t] for t in terms]).T if len(docs) else None


def best_of(lists: BlockedLists, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray,
            best: list[tuple[int, int]], top: int = TOP) -> list[tuple[int, int]]:
    """``best``, pairs of (-score, doc_id), updated with the documents of the lists.

    Lists are visited from the weightiest term on. When the terms left can't add up to the
    last of the best scores, no document outside the visited lists can be among the best.
    """
    most = weights * lists.impacts[:, terms].max(0).astype("i8")
    order = np.argsort(-most, kind="stable")
    left = np.append(np.cumsum(most[order][::-1])[::-1], 0)
    seen = np.zeros(len(ids), bool)
    for at, k in enumerate(order):
        least = -best[top - 1][0] if len(best) >= top else 1
        if left[at] < least:
            break
        docs, starts, greatest = lists.blocks(terms[k], terms)
        if not len(docs):
            continue
        open_blocks = greatest.astype("i8") @ weights >= least
        docs = docs[np.repeat(open_blocks, np.diff(np.append(starts, len(docs))))]
        docs = docs[~seen[docs]]
        seen[docs] = True
        scores = lists.impacts[np.ix_(docs, terms)].astype("i8") @ weights
        good = scores >= least
        best = sorted([*best, *zip((-scores[good]).tolist(), ids[docs[good]].tolist())])[:top]
    return best


def _search(queries: list[tuple[np.ndarray, np.ndarray]], terms: int, documents: int, all_terms: int, top: int):
    """Each task's best documents per query; ``queries`` have term numbers and weights."""
    stretch = max(1, CELLS // terms)

    def run(batches):
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for part in (batch.slice(at, stretch) for at in range(0, batch.num_rows, stretch)):
                n = part.column("n").to_numpy()
                counts = part.column("counts")
                row = np.repeat(np.arange(len(n)), counts.value_lengths().to_numpy())
                tf = counts.flatten().to_numpy()
                short = 75 + 25 * n * documents // all_terms  # shorter documents give a term more impact
                impacts = np.zeros((len(n), terms), "f4")  # whole numbers up to a million
                impacts[row, part.column("terms").flatten().to_numpy()] = 10**9 * tf // (1000 * tf + 12 * short[row])
                lists, ids = BlockedLists(impacts), part.column("doc_id").to_numpy()
                for q, (wanted, weights) in enumerate(queries):
                    best[q] = best_of(lists, wanted, weights, ids, best[q], top)
        rows = [(q, doc, -score) for q, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_pydict(
            {name: pa.array([r[k] for r in rows], pa.int64()) for k, name in enumerate(("query", "doc_id", "score"))})

    return run


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank from 1, doc_id and score.

    A term weighs more the fewer documents have it, and counts less the more often a document
    repeats it and the longer the document is. Only scores above zero are returned; equal ones
    are ranked by doc_id. Missing and empty texts match nothing, and repeated items are answered
    once. A document without an id counts in the statistics but isn't returned; repeated
    documents are ranked each.
    """
    found = None
    for block in _query_blocks(items):
        number = {term: k for k, term in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        if not number:
            continue
        counted = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _count_terms(number), "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0"), "terms")
        documents, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        weight = np.zeros(len(number), "i8")
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        queries = [([number[t] for t in terms], list(terms.values())) for _, terms in block]
        queries = [(np.array(t, int), weight[t] * np.array(repeats, "i8")) for t, repeats in queries]
        names = docs.sparkSession.createDataFrame(list(enumerate(item for item, _ in block)), "query long, item_id long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = (counted.where("doc_id IS NOT NULL AND size(terms) > 0")
                  .mapInArrow(_search(queries, len(number), documents or 0, all_terms or 0, top),
                              "query long, doc_id long, score long")
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                  .join(names, "query").select("item_id", "rank", "doc_id", "score"))
        found = ranked if found is None else found.union(ranked)
    return found if found is not None else docs.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long")
