"""Document quality by Bradley-Terry ranking of labelled documents.

From all pairs of a better and a worse document the model learns weights such that the better one
gets the higher score: logistic loss on the difference of their features. The pairs are never formed:
documents of like strength are summed first. The score that separates kept from rejected documents is
a quantile of all labelled scores.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.llm.common import each_text, stage

LEVELS = 4000  # so many levels of strength are told apart while fitting
KEEP_FROM = 0.7  # documents with at least this score are kept

FEATURES = ["log_words", "word_length", "letters", "upper", "digits", "marks", "signs", "spaces", "capital_words",
            "plain_words", "distinct_words", "repeated_neighbours", "top_word", "repeated_lines", "compression",
            "line_words", "long_words", "sentence_ends", "marked_words", "bar_words"]


def features(text: str) -> list[float]:
    """Measures of form, not of topic or language; all zero but for an empty text's own values."""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    lines = [x for x in text.split("\n") if x.strip()]
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    digits = sum(map(len, re.findall(r"\d+", text)))
    upper = sum(map(len, re.findall(r"[A-ZÀ-ÞŒ]+", text)))
    marks = text.count(".") + text.count(",") + text.count("?") + text.count(";") + text.count(":")
    spaces = chars - sum(map(len, words)) if words else 0
    counts: dict[str, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    raw = text.encode("utf-8", "surrogatepass")
    packed = sum(len(zlib.compress(raw[i:i + 32768], 1)) for i in range(0, len(raw), 32768)) / max(len(raw), 1)
    return [np.log1p(len(words)), letters / n / 10, letters / chars, upper / max(letters, 1), digits / chars,
            marks / n, (chars - letters - digits - marks - spaces) / chars, spaces / chars,
            sum(w[0].isupper() for w in words) / n, sum(w.isalpha() for w in words) / n, len(counts) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, max(counts.values(), default=0) / n,
            1 - len(set(lines)) / max(len(lines), 1), packed, np.log1p(n / max(len(lines), 1)),
            sum(len(w) > 20 for w in words) / n, sum(w[-1] in ".?!" for w in words) / n,
            sum(not w[-1].isalnum() and w[-1] not in ".,;:?!)\"'" for w in words) / n,
            sum(not c.isalnum() for c in words if len(c) == 1) / n]


@dataclass
class Ranking:
    """A fitted ranking: feature scaling, weights and the score at which documents are kept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        """The Bradley-Terry strength of each row of features."""
        return np.clip((rows - self.mean) / self.scale, -5, 5) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 in the order of strength; the cut gets exactly KEEP_FROM."""
        at_cut = np.log(KEEP_FROM / (1 - KEEP_FROM))
        return 1 / (1 + np.exp(-np.clip(self.strength(rows) - self.cut + at_cut, -30, 30)))


def _slope_and_curvature(weights: np.ndarray, levels: dict[bool, tuple[np.ndarray, ...]]):
    """Per task the sum of its rows' features, weighted by the pairs that a row has on the wrong side, and
    the sum of their products, weighted by how undecided its pairs are."""

    def run(batches):
        total = np.zeros((len(weights) + 1, len(weights)))
        for batch in batches:
            z = np.stack([batch.column(name).to_numpy() for name in FEATURES], 1)
            good, strength = batch.column("good").to_numpy(zero_copy_only=False), z @ weights
            for kind, (at, wrong, undecided) in levels.items():
                rows, own = z[good == kind], strength[good == kind]
                total[0] += np.interp(own, at, wrong) @ rows
                total[1:] += (rows * np.interp(own, at, undecided)[:, None]).T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["sums"])

    return run


def quantile_gap(values: DataFrame, below: int) -> float:
    """The middle between the ``below``-th lowest ``strength`` and the next one, by ever finer counts."""
    low, high = values.agg(F.min("strength"), F.max("strength")).first()
    after = high
    while low < high:
        part = F.floor((F.col("strength") - low) / ((high - low) / LEVELS))
        found = (values.where(F.col("strength").between(low, high)).groupBy(part.alias("part"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("strength").alias("low"), F.max("strength").alias("high"))
                 .orderBy("part").collect())  # at most LEVELS + 1 short rows
        at = 0
        while below > found[at]["n"]:
            below, at = below - found[at]["n"], at + 1
        after = found[at + 1]["low"] if at + 1 < len(found) else after
        low, high = found[at]["low"], found[at]["high"]
        if below == found[at]["n"]:
            return (high + after) / 2
        after = high
    return low


def fit_ranking(measured: DataFrame, penalty: float = 1e-3) -> Ranking:
    """Fit strengths on all pairs of a good and a bad row, and cut at the share of bad ones.

    ``measured`` has ``good`` and a column for each of FEATURES. The cut is the quantile of all
    strengths that corresponds to the share of bad documents, moved to the middle of the gap to the
    next document. With one class only, every document gets the same strength and is kept.
    """
    size, weights = len(FEATURES), np.zeros(len(FEATURES))
    found = measured.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, FEATURES), *map(F.stddev_pop, FEATURES)).first()
    goods, bads = found[:2]
    mean, scale = np.array([x or 0.0 for x in found[2:]]).reshape(2, size)
    scale = scale + 1e-6
    if not goods or not bads:
        return Ranking(mean, scale, weights, 0.0)
    z = measured.select("good", *(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), (F.col(name) - float(m)) / float(s))).alias(name)
                                  for name, m, s in zip(FEATURES, mean, scale)))

    def strength():
        return sum((F.col(name) * float(w) for name, w in zip(FEATURES, weights)), F.lit(0.0))

    for _ in range(30):  # Newton's method
        width = max(10 * np.abs(weights).sum() / LEVELS, 1e-9)
        sums = np.array(z.groupBy("good", F.round(strength() / float(width)).alias("level"))
                        .agg(F.count(F.lit(1)), *map(F.sum, FEATURES)).collect(), float)
        good, bad = (sums[sums[:, 0] == kind] for kind in (1, 0))
        at_good, at_bad = (x[:, 3:] @ weights / x[:, 2] for x in (good, bad))
        lost = 1 / (1 + np.exp(np.clip(at_good[:, None] - at_bad, -30, 30)))  # chance that the bad one of a pair wins
        undecided = lost * (1 - lost)
        levels = {}
        for kind, at, *each in ((True, at_good, lost @ bad[:, 2], undecided @ bad[:, 2]),
                                (False, at_bad, -good[:, 2] @ lost, good[:, 2] @ undecided)):
            levels[kind] = at[np.argsort(at)], *(x[np.argsort(at)] / goods / bads for x in each)
        both = good[:, 3:].T @ undecided @ bad[:, 3:] / goods / bads
        tasks = z.mapInArrow(_slope_and_curvature(weights, levels), "sums array<double>").collect()  # a small matrix each
        slope, *own = sum(np.array(r["sums"]) for r in tasks).reshape(size + 1, size)
        step = np.linalg.solve(np.array(own) - both - both.T + penalty * np.eye(size), slope - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return Ranking(mean, scale, weights, quantile_gap(z.select(strength().alias("strength")), bads))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``good`` and the features of every labelled document. Texts are measured where they are; only the
    measures meet the labels."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))

    def measure(batches):
        for batch in batches:
            rows = np.array([features(t) for t in each_text(batch.column("text"))], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, rows.T)], names=["doc_id", *FEATURES])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(measure, ", ".join([f"doc_id {id_type}", *(f"{name} double" for name in FEATURES)]))
            .join(known, "doc_id").select("good", *FEATURES))


def train(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows without either are left out.
    """
    return fit_ranking(stage(labelled_features(docs, labels), "quality-features"))


def _rate(model: Ranking):
    """An Arrow function from texts to scores."""

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([features(t) for t in each_text(texts)])), pa.float64())

    return rate


def score(docs: DataFrame, model: Ranking) -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` from 0 to 1, in place of any such column; missing
    texts count as empty."""

    return docs.withColumn("quality_score", _rate(model)("text"))


def keep_good(docs: DataFrame, model: Ranking, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose score is at least ``keep_from``, with their own columns."""
    return docs.where(_rate(model)("text") >= keep_from)
