"""Hard negatives for contrastive training, found by summaries of vector segments.

For an anchor, its positives are the vectors of the same label that are most like it. A hard
negative of an anchor and a positive has another label and is nearly as like the anchor as that
positive: its score lies between two shares of the positive's. Above the upper share it might
well be mislabelled, below the lower one it teaches little.

Scores are inner products. Each vector is cut into segments, and the mean and the deviation of
every segment are stored. Within a segment, the product of two vectors is the product of their
means, plus or minus at most the product of their deviations (each times the segment's length). So
the summaries bound a score from both sides. Vectors that can't be among the best are left out,
those that remain are bounded by shorter segments, and only what is left then is scored exactly.

Anchors meet the vectors in blocks. Each pair of a block of anchors and a shard of vectors gives
a few rows for each anchor, and the best of those are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurospan.llm.common import materialize

#: Numbers of segments, from the coarsest summary to the finest.
SEGMENTS = (1, 4, 16)


def summarize(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, times the root of its length: then the products of
    two vectors' means and deviations need no further factor."""
    width = vectors.shape[1]
    starts = np.unique(np.arange(min(segments, width)) * width // min(segments, width))
    lengths = np.diff(np.append(starts, width))
    means = np.add.reduceat(vectors, starts, axis=1) / np.sqrt(lengths)
    squares = np.add.reduceat(vectors * vectors, starts, axis=1)
    return means, np.sqrt(np.maximum(squares - means * means, 0))


class Shard:
    """Vectors with their ids, labels and summaries."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
        self.summaries = [summarize(vectors.astype(np.float64), s) for s in SEGMENTS]

    def best_between(
        self, anchor: "Shard", k: int, limits: list[tuple[float, float]], among: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each pair of limits, rows and scores of the ``k`` vectors ``among`` the given rows with
        the highest inner product with ``anchor`` within them, best first, ties to the smaller id."""
        for (means, spreads), (mean, spread) in zip(self.summaries, anchor.summaries):
            middle = _products(means, mean[0], among)
            reach = _products(spreads, spread[0], among) + 1e-9 * (1 + self.norms[among] * anchor.norms[0])
            upper, lower = middle + reach, middle - reach
            open_ = np.zeros(len(among), dtype=bool)
            for low, high in limits:
                sure = lower[(lower >= low) & (upper <= high)]
                floor = np.partition(sure, -k)[-k] if len(sure) >= k else low
                open_ |= (upper >= floor) & (lower <= high)
            among = among[open_]
        scores = _products(self.vectors, anchor.vectors[0], among)
        found = []
        for low, high in limits:
            fits = np.flatnonzero((scores >= low) & (scores <= high))
            if len(fits) > k:  # ties with the last one stay, for their ids to decide
                fits = fits[scores[fits] >= np.partition(scores[fits], -k)[-k]]
            fits = fits[np.lexsort((self.ids[among[fits]], -scores[fits]))[:k]]
            found.append((among[fits], scores[fits]))
        return found


def _products(matrix: np.ndarray, vector: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of the given rows; copying most rows would take longer than using all."""
    return matrix[rows] @ vector if 4 * len(rows) < len(matrix) else (matrix @ vector)[rows]


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _best(
    anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool, shares: tuple[int, int], shard_rows: int, block_rows: int
) -> DataFrame:
    """The best ``k`` vectors for each anchor and each of its positives.

    With ``same_label``, vectors of the anchor's label are wanted, at any score, and there are no
    positives yet. Else those of other labels whose score is within ``shares`` (in percent) of the
    positive's. Returns ``anchor_id``, ``positive_id``, ``positive_score``, ``rank``, ``vec_id``, ``score``.
    """
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-anchors.count() // block_rows) or 1
    size = F.size("vector").alias("size")
    left = vectors.select(
        "vec_id", "label", "vector", size, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    right = anchors.select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("anchor"), "positives", size,
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(asked):
            wide = [_matrix(c, np.int64) for c in (rows["vector"], asked["anchor"])]
            largest = [float(np.abs(m).max(initial=0)) for m in wide]
            # floats are faster, and exact while all sums stay below 2 ** 52
            kind = np.float64 if largest[0] * largest[1] * wide[0].shape[1] < 2**52 else np.int64
            shard = Shard(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), wide[0].astype(kind))
            for own, label, vector, positives in zip(
                asked["anchor_id"].to_pylist(), asked["own_label"].to_pylist(), wide[1].astype(kind), asked["positives"].to_pylist()
            ):
                anchor = Shard(np.array([own]), np.array([label]), vector[None])
                alike = shard.labels == label
                among = np.flatnonzero(alike & (shard.ids != own) if same_label else ~alike)
                limits = [(-np.inf, np.inf)] if same_label else [
                    (-(-shares[0] * p["score"] // 100), shares[1] * p["score"] // 100) for p in positives
                ]
                for positive, (at, scores) in zip(positives, shard.best_between(anchor, k, limits, among)):
                    found += [(own, positive["vec_id"], positive["score"], int(shard.ids[i]), int(s)) for i, s in zip(at, scores)]
        return pa.table([pa.array(c, pa.int64()) for c in list(zip(*found)) or [[]] * 5], names=names)

    key = ["size", "shard", "block"]
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (
        left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, ", ".join(f"{n} long" for n in names))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    )


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, shares: tuple[int, int] = (50, 95),
    shard_rows: int = 16_384, block_rows: int = 8_192,
) -> DataFrame:
    """Hard negatives for the vectors where ``is_anchor`` holds.

    ``vectors`` has ``vec_id`` (unique), ``label`` (not null) and ``vector``, an array of whole
    numbers; only vectors of the same length are compared. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score`` for up to
    ``negatives`` rows of each anchor and each of its ``positives`` best rows. Ties go to the
    smaller id. A pair without a fitting vector gives no row.
    """
    vectors = vectors.select("vec_id", "label", "vector")
    anchors = vectors.where(is_anchor)
    none_yet = F.array(F.struct(F.lit(None).cast("long").alias("vec_id"), F.lit(None).cast("long").alias("score")))
    closest = _best(anchors.withColumn("positives", none_yet), vectors, positives, True, shares, shard_rows, block_rows)
    chosen = materialize(
        closest.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
        .withColumnRenamed("anchor_id", "vec_id")
    )
    hard = _best(anchors.join(chosen, "vec_id"), vectors, negatives, False, shares, shard_rows, block_rows)
    return hard.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth embedding, in 1/256 fixed point.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. Rows without a label or vector, and
    those with a null or non-finite component, take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    return mine(usable.select("vec_id", "label", whole.alias("vector")), F.col("vec_id") % 50 == 0)
