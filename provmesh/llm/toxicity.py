"""Toxicity scores by weak supervision.

Lexicon and pattern voters look at every document. A generative label model estimates from the
vote patterns of the whole corpus how often each voter fires on toxic and on clean documents,
and how strongly voters repeat each other. The labels it infers then train a linear classifier.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.llm.common import each_text, stage

MAX_LABELLED = 20_000  # most labelled documents that the lexicon and the classifier are fitted on
MAX_TERMS = 100  # each finds one in a hundred of the toxic documents that the others miss
LEXICON_VOTERS = 10
STEMS = (4, 6)  # word beginnings of these lengths may be terms; "$" marks the end of a word
WORD = re.compile(r"[^\W\d_]+")
PATTERNS = [re.compile(r"\b(?:[A-Z]{3,}[ ,]+){3}"), re.compile(r"[!?]{2,}"),
            re.compile(r"\b(?:you|du|tu|vous|usted)\b[^.!?\n]{0,40}!", re.IGNORECASE)]
VOTERS = LEXICON_VOTERS + len(PATTERNS)


def stems(text: str) -> set[str]:
    """All candidate terms of a text."""
    words = {w + "$" for w in WORD.findall(text.lower())}
    return {w[:n] for w in words for n in STEMS if len(w) >= n}


def _arrays(make, element: str):
    """An Arrow function from texts to lists, with missing texts as empty ones."""
    kind = pa.list_({"string": pa.string(), "int": pa.int32()}[element])

    @F.arrow_udf(f"array<{element}>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([make(t) for t in each_text(texts)], kind)

    return run


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[str]:
    """Terms that occur in toxic documents and hardly in clean ones, the most frequent first.

    Reads at most ``max_labelled`` labelled documents, chosen by the hash of their id. Copies of
    a text count once. Nine in ten documents with a term must be toxic, and it must add at least
    three toxic ones, or one in a hundred of them, to those that earlier terms find.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled))
    seen = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])
                 .select("toxic", _arrays(lambda t: sorted(stems(t)), "string")("text").alias("terms")), "terms")
    least = max(3, -(-seen.where("toxic = 1").count() // 100))
    counts = (seen.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
              .where((F.col("bad") >= least) & (F.col("bad") >= 0.9 * F.col("all"))))
    held = (seen.where("toxic = 1").withColumn("doc", F.monotonically_increasing_id()).select("doc", F.explode("terms").alias("term"))
            .join(F.broadcast(counts), "term").groupBy("doc").agg(F.collect_list("term").alias("terms")))
    open_docs = [set(r["terms"]) for r in held.collect()]
    terms: list[str] = []
    for r in counts.orderBy(F.desc("bad"), F.length("term"), "term").collect():
        rest = [d for d in open_docs if r["term"] not in d]
        if len(open_docs) - len(rest) >= least:
            terms.append(r["term"])
            open_docs = rest
    return terms


def hits(text: str, terms: dict[str, int]) -> list[int]:
    """Numbers of the terms in the text, then MAX_TERMS + k for each matching pattern k."""
    return sorted(terms[s] for s in stems(text) & terms.keys()) + [
        MAX_TERMS + k for k, p in enumerate(PATTERNS) if p.search(text)]


def votes(found: list[int]) -> int:
    """The voters that fire, as bits. Terms are dealt out over the lexicon voters."""
    mask = 0
    for i in found:
        mask |= 1 << (i % LEXICON_VOTERS if i < MAX_TERMS else LEXICON_VOTERS + i - MAX_TERMS)
    return mask


@dataclass
class LabelModel:
    """Chance of each voter to fire on toxic and on clean documents, weights and prior.

    A voter that does not fire abstains. Only the silence of the whole lexicon, the last column
    of the votes, speaks for a clean document.
    """

    toxic: np.ndarray = field(default_factory=lambda: np.full(VOTERS + 1, 0.5))
    clean: np.ndarray = field(default_factory=lambda: np.full(VOTERS + 1, 0.5))
    weight: np.ndarray = field(default_factory=lambda: np.ones(VOTERS + 1))
    prior: float = 0.1

    def posterior(self, fires: np.ndarray) -> np.ndarray:
        """Chance that a document with these votes is toxic."""
        speaks = np.log(self.toxic / self.clean)
        speaks[:-1] = np.maximum(speaks[:-1], 0)
        odds = np.log(self.prior / (1 - self.prior)) + fires @ (speaks * self.weight)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def as_bits(masks) -> np.ndarray:
    """Votes as rows of booleans, with the silence of the lexicon as the last column."""
    masks = np.asarray(masks, "i8").reshape(-1, 1)
    return np.c_[masks >> np.arange(VOTERS) & 1, masks % (1 << LEXICON_VOTERS) == 0].astype(bool)


def fit_label_model(fires: np.ndarray, counts: np.ndarray, known: np.ndarray, toxic: np.ndarray,
                    steps: int = 25) -> LabelModel:
    """Expectation-maximisation over vote patterns with their counts.

    ``known`` has the votes of labelled documents and ``toxic`` their labels; they start the
    estimates and keep weight in each step, so that the model explains toxicity and not some
    other trait that makes voters agree. A voter that fires together with others beyond what
    the label explains gets a smaller weight.
    """
    model = LabelModel(prior=float(np.clip(toxic.mean() if len(toxic) else 0.1, 0.01, 0.99)))
    anchor = max(1.0, counts.sum() / max(len(known), 1))

    def rate(chance: np.ndarray, label: np.ndarray) -> np.ndarray:
        fired = chance * counts @ fires + anchor * (label @ known)
        return np.clip((fired + 0.1) / (chance @ counts + anchor * label.sum() + 1), 1e-4, 1 - 1e-4)

    nothing = np.zeros(len(counts))
    model.toxic, model.clean = rate(nothing, toxic), rate(nothing, 1 - toxic)
    for _ in range(steps):
        p = model.posterior(fires)
        model.toxic, model.clean = rate(p, toxic), rate(1 - p, 1 - toxic)
        shared = np.zeros((VOTERS + 1, VOTERS + 1))
        for chance, centre in ((p, model.toxic), (1 - p, model.clean)):
            apart = (fires - centre) / np.sqrt(centre * (1 - centre))
            shared += (apart * (chance * counts)[:, None]).T @ apart / max(counts.sum(), 1)
        np.fill_diagonal(shared, 0)
        model.weight = 1 / (1 + np.clip(shared, 0, 1).sum(1))
    return model


def fit_linear(rows: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression on soft labels; the last weight is the constant."""
    x = np.c_[rows, np.ones(len(rows))]
    w, total = np.zeros(x.shape[1]), max(weight.sum(), 1e-9)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (target - p)) / total - penalty * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x / total + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _inputs(found: list[list[int]]) -> np.ndarray:
    """Per document: any term at all, each term, each pattern."""
    x = np.zeros((len(found), 1 + MAX_TERMS + len(PATTERNS)))
    for row, f in zip(x, found):
        row[[1 + i for i in f]] = 1
        row[0] = any(i < MAX_TERMS for i in f)
    return x


def score(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id`` and toxicity ``score`` from 0 to 1 of every document.

    ``labels`` (doc_id, toxic 0 or 1) are the only labels used. Each text is read once for its
    votes; missing texts count as empty. Without labels of both kinds nothing can be told apart
    and every score is low.
    """
    terms = {t: i for i, t in enumerate(learn_lexicon(docs, labels, max_labelled))}
    found = stage(docs.select(F.col("doc_id").cast("long"),
                              _arrays(lambda t: hits(t, terms), "int")("text").alias("hits")), "votes")

    @F.arrow_udf("int")
    def cast(column: pa.Array) -> pa.Array:
        return pa.array([votes(h) for h in column.to_pylist()], pa.int32())

    patterns = found.groupBy(cast("hits").alias("votes")).count().toPandas()  # at most 2 ** VOTERS rows
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_labelled))
    sample = found.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "toxic").select("hits", "toxic").collect()
    known = as_bits([votes(r["hits"]) for r in sample])
    toxic = np.array([float(r["toxic"]) for r in sample])
    model = fit_label_model(as_bits(patterns["votes"]), patterns["count"].to_numpy(float), known, toxic)
    linear = fit_linear(_inputs([r["hits"] for r in sample]), model.posterior(known), np.ones(len(known)))
    if not len(sample):
        linear[-1] = -5.0

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        x = _inputs(column.to_pylist())
        return pa.array(1 / (1 + np.exp(-np.clip(x @ linear[:-1] + linear[-1], -30, 30))), pa.float64())

    return found.select("doc_id", rate("hits").alias("score"))
