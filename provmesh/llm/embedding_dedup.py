"""Near-duplicate embeddings: vectors whose cosine reaches a threshold, and their groups.

Vectors are dealt into shares, and every two shares meet in one tile, so each pair is compared exactly
once. A tile takes its products in single precision first; only what comes near the threshold is
computed again in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.llm.common import stage
from provmesh.llm.near_dedup import smallest_reachable
from provmesh.operators.networks import components

THRESHOLD = 0.95
BUCKET = 2048  # vectors that a tile compares at once on either side
SHARE_BYTES = 2**24  # most that a share's vectors take in double precision, on average
SHARES = 8  # so many shares keep a cluster busy where fewer would do
SLACK = 1e-3  # above the error of single precision for vectors of up to 10,000 components


def bucket_plan(vectors: int, length: int) -> int:
    """Into how many shares so many vectors are dealt. The work grows with the square of ``vectors``,
    what a task holds doesn't grow."""
    return max(1, min(SHARES, math.ceil(vectors / BUCKET)), math.ceil(vectors * length * 8 / SHARE_BYTES))


def _matrix(column, kind: str = "f8") -> np.ndarray:
    """An Arrow list column of equally long lists as a matrix."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def close_pairs(unit: np.ndarray, first: int, threshold: float = THRESHOLD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of unit vectors with a cosine of at least ``threshold``, block by block.

    With ``first``, the first so many vectors are compared with the others only; without it, all
    with all.
    """
    single = unit.astype("f4")
    for top in range(0, first or len(unit), BUCKET):
        left = np.arange(top, min(top + BUCKET, first or len(unit)))
        for start in range(first or top, len(unit), BUCKET):
            right = np.arange(start, min(start + BUCKET, len(unit)))
            near = single[left] @ single[right].T >= threshold - SLACK
            rows, columns = left[near.any(1)], right[near.any(0)]
            i, j = np.nonzero((unit[rows] @ unit[columns].T >= threshold) & (rows[:, None] < columns))
            if len(i):
                yield rows[i], columns[j]


def _compare_tile(threshold: float):
    """Of one tile: per vector the links found here, and one link into its group."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        side, whole, node, copies = (tile.column(c).to_numpy() for c in ("side", "whole", "node", "copies"))
        first = 0 if whole[0] else int((side == 0).sum())
        links, joined = np.zeros(len(node), "i8"), [np.zeros((2, 0), "i8")]
        if whole[0] or 0 < first < len(side):
            unit = _matrix(tile.column("vector"))
            unit /= np.abs(unit).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            for i, j in close_pairs(unit, first, threshold):
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                # Of a block's links only one per vector is kept, so many close vectors take little room.
                met, ends = np.unique(np.r_[i, j], return_inverse=True)
                joined.append(np.stack([met, met[smallest_reachable(len(met), ends[:len(i)], ends[len(i):])]]))
        linked = np.flatnonzero(links)
        group = smallest_reachable(len(node), *np.concatenate(joined, axis=1))
        return pa.table({"node": node[linked], "links": links[linked], "other": node[group[linked]]})

    return run


def close_links(classes: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows (node, links, other): links found for a vector and one other vector of its group.

    ``classes`` has one row per different ``vector``, with its ``node`` and number of ``copies``.
    No task holds more than two shares, however alike the vectors are.
    """
    found = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    shares = bucket_plan(found[0], found[1] or 0)
    tiles = (classes.withColumn("share", F.pmod(F.xxhash64("node"), F.lit(shares)))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
             .select(F.size("vector").alias("length"), F.least("share", "other").alias("low"),
                     F.greatest("share", "other").alias("high"), (F.col("share") > F.col("other")).cast("int").alias("side"),
                     (F.col("share") == F.col("other")).alias("whole"), "node", "copies", "vector"))
    return tiles.groupBy("length", "low", "high").applyInArrow(_compare_tile(threshold), "node long, links long, other long")


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): its links and the smallest id of its group.

    Two rows are linked when their cosine reaches the threshold, and groups follow links of links.
    Equal vectors are compared once, whatever their number, and different ones without exception. Vectors that are missing,
    zero or hold missing or non-finite components have no links, nor have those without an id or
    with another length. Repeated rows count as vectors of their own.
    """
    usable = (F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("vector"))
    classes = stage(rows.where("vector IS NOT NULL").groupBy("vector")
                    .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    found = stage(close_links(classes, threshold), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (classes.join(links, "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.join(named, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
