"""Exact top-k inner-product search in M-trees.

Vectors are dealt into shards, and each shard is an M-tree: pages of vectors around a routing
vector, pages of such pages, and so on. A page stores its covering radius and every entry's
distance to the page's routing vector. By the triangle inequality, the stored distances bound an
entry's inner product with a query before it is computed, so most entries of far pages are passed
over. The bounds are exact: the result is that of comparing every pair.

Many queries go through a tree together, each to its most promising page first. A page's entries are
compared with all queries that they may matter to in one matrix product.

Queries meet every shard in blocks; each pair of a block and a shard gives at most k rows for
each query, and the best k of those are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neurospan.context import read_table

PAGE = 256
#: Queries that go through a tree together.
TOGETHER = 512
#: Less than any inner product.
NONE = -(1 << 62)


class Page:
    """A node of the tree. ``near`` holds the entries' distances to the routing vector
    ``center``; ``below`` holds the pages of an inner node, or is None for a leaf."""

    __slots__ = ("center", "radius", "near", "vectors", "norms", "ids", "radii", "below")

    def __init__(self, center, vectors, ids=None, below=None):
        self.center, self.vectors, self.ids, self.below = center, vectors, ids, below
        self.norms = np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)
        self.near = np.sqrt(((vectors - center).astype(np.float64) ** 2).sum(axis=1))
        self.radii = np.array([p.radius for p in below]) if below else 0.0
        self.radius = float((self.near + self.radii).max())


def _grouped(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows split into groups of at most ``size`` around evenly spaced members."""
    if len(vectors) <= size:
        return [np.arange(len(vectors))]
    seeds = vectors[:: max(1, size // 2, -(-len(vectors) // 64))].astype(np.float64)
    apart = (seeds**2).sum(axis=1) - 2 * (vectors.astype(np.float64) @ seeds.T)
    nearest = apart.argmin(axis=1)
    groups = []
    for i in np.unique(nearest):
        rows = np.flatnonzero(nearest == i)
        if len(rows) == len(vectors):  # equal vectors can't be told apart by distance
            groups += np.array_split(rows, -(-len(rows) // size))
        else:
            groups += [rows[g] for g in _grouped(vectors[rows], size)]
    return groups


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Page:
    """Load an M-tree from the leaves up."""
    pages = [Page(vectors[g[0]], vectors[g], ids=ids[g]) for g in _grouped(vectors, PAGE)]
    while len(pages) > 1:
        centers = np.stack([p.center for p in pages])
        pages = [
            Page(centers[g[0]], centers[g], below=[pages[i] for i in g])
            for g in _grouped(centers, max(2, min(PAGE, len(pages))))
        ]
    return pages[0]


class Search:
    """The ``k`` best vectors of a tree for each of several queries, which go through it together.

    ``scores`` and ``found`` hold inner products and ids, best first, ties to the smaller id. A
    vector with a query's own id is left out. Places that stay empty have the score ``NONE``.
    """

    def __init__(self, tree: Page, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norm2 = np.einsum("ij,ij->i", queries, queries).astype(np.float64)
        self.norm = np.sqrt(self.norm2)
        self.scores = np.full((len(ids), k), NONE, queries.dtype)
        self.found = np.full((len(ids), k), -1, np.int64)
        self._visit(tree, np.arange(len(ids)), queries @ tree.center)

    def _visit(self, page: Page, rows: np.ndarray, at_center: np.ndarray) -> None:
        """Look through a page for the queries ``rows``, whose products with its routing vector are known."""
        center2 = float(page.center.astype(np.float64) @ page.center)
        norm2 = self.norm2[rows]
        to_center = np.sqrt(np.maximum(0.0, norm2 + center2 - 2.0 * at_center))
        slack = 1e-9 * (norm2 + center2 + float(page.norms.max()) + 1)
        highest = to_center[:, None] - page.near
        highest *= highest
        np.subtract(page.norms, highest, out=highest)
        highest /= 2
        highest += (norm2 / 2 + slack)[:, None]
        if page.below is not None:
            highest += self.norm[rows, None] * page.radii
        open_ = np.flatnonzero((highest >= self.scores[rows, -1:]).any(axis=0))
        if not len(open_):
            return
        products = self.queries[rows] @ page.vectors[open_].T
        if page.below is None:
            self._keep(rows, page.ids[open_], products)
            return
        limits = products + self.norm[rows, None] * page.radii[open_] + slack[:, None]
        nearest = limits.argmax(axis=1)  # each query sees its most promising page first
        for first in (True, False):
            for i, below in enumerate(open_):
                own = (nearest == i) == first
                own = np.flatnonzero(own & (limits[:, i] >= self.scores[rows, -1]))
                if len(own):
                    self._visit(page.below[below], rows[own], products[own, i])

    def _keep(self, rows: np.ndarray, ids: np.ndarray, products: np.ndarray) -> None:
        """Put the vectors of a leaf that are among the best of a query into its places."""
        k = self.k
        good = (products >= self.scores[rows, -1:]) & (ids != self.ids[rows, None])
        many = np.flatnonzero(good.sum(axis=1) > k)
        if len(many):
            among = np.where(good[many], products[many], NONE)
            good[many] &= among >= np.partition(among, -k, axis=1)[:, [-k]]
        at, column = np.nonzero(good)
        changed = np.unique(at)
        own = rows[changed]
        query = np.concatenate((at, np.repeat(changed, k)))
        scores = np.concatenate((products[at, column], self.scores[own].ravel()))
        found = np.concatenate((ids[column], self.found[own].ravel()))
        order = np.lexsort((found, -scores, query))
        best = order[np.searchsorted(query[order], changed)[:, None] + np.arange(k)]
        self.scores[own], self.found[own] = scores[best], found[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _exact(*matrices: np.ndarray) -> type:
    """Floats while every inner product of these whole numbers is exact in them."""
    widest = max(float(np.abs(m).max(initial=0)) for m in matrices)
    return np.float64 if widest**2 * matrices[0].shape[1] < 2**52 else np.int64


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both tables have ``vec_id`` (unique) and ``vector``, an array of whole numbers. A
    candidate with the query's id is left out. Only vectors of the same length are compared.
    Returns ``query_id``, ``rank``, ``vec_id``, ``score``; a query with fewer candidates gets
    those there are.
    """
    shards = -(-candidates.count() // shard_rows) or 1
    blocks = -(-queries.count() // block_rows) or 1
    size = F.size("vector").alias("size")
    left = candidates.select(
        "vec_id", "vector", size, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    right = queries.select(
        "vec_id", "vector", size, F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
    )

    def compare(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(asked):
            rows, wanted = _matrix(vectors["vector"]), _matrix(asked["vector"])
            kind = _exact(rows, wanted)
            tree = build_tree(vectors["vec_id"].to_numpy(), rows.astype(kind))
            own, wanted = asked["vec_id"].to_numpy(), wanted.astype(kind)
            for at in range(0, len(own), TOGETHER):
                best = Search(tree, own[at : at + TOGETHER], wanted[at : at + TOGETHER], k)
                query, place = np.nonzero(best.scores != NONE)
                found.append((best.ids[query], best.found[query, place], best.scores[query, place].astype(np.int64)))
        columns = [pa.array(np.concatenate(c)) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    key = ["size", "shard", "block"]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        left.groupBy(*key).cogroup(right.groupBy(*key))
        .applyInArrow(compare, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def fixed_point(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: the components times ``scale``, rounded down to whole
    numbers. Vectors that are null, empty or have a null or non-finite component are left out."""
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite).select(
        "vec_id", whole.alias("vector")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one, in 1/256
    fixed point. Returns ``query_id``, ``rank``, ``vec_id``, ``score``."""
    vectors = fixed_point(read_table(spark, data_dir, "embeddings"), "embedding", 256)
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)
