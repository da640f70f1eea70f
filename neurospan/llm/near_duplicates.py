"""N-gram Jaccard join by MinHash prefixes of one length, verified exactly.

Each document is the set of its five-word runs. Its MinHash signature is cut into a number of
paths. Two documents are candidates if some path of theirs has the same prefix. A longer prefix
gives fewer false candidates but misses more pairs, so its length is computed beforehand: the
longest that finds pairs at the wanted similarity with the target recall. Prefixes are compared by
their hashes (banding); no tries are built. Candidates are then verified exactly on their sets.

Work stays linear where documents repeat. Documents with the same set are one class and enter
as one. Each member of a prefix is linked to its least member, not to all others.
Candidates linked that way are brought together once, in blocks of bounded size, and the
verified pairs are counted inside the tasks: each pair of blocks gives a count for each document
and one link to the least document that its verified pairs connect it to, so chains stay whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from neurospan.context import read_table
from neurospan.llm.common import broadcast_if_small, keeping_columns, map_batches, materialize, mix, shingle_hashes, word_hashes

SHINGLE, SIMILARITY = 5, 0.8
TREES, DEPTH, RECALL = 24, 10, 0.999
#: Tables of two or three numbers a document are broadcast to the texts up to this many rows, so
#: that only the sets of candidates are shuffled. Longer ones meet the texts in a shuffle.
BROADCAST_ROWS = 1_000_000


def prefix_length(trees: int, depth: int, similarity: float, recall: float) -> int:
    """Shorten the prefix from ``depth`` until the chance that a pair of this similarity shares
    it in some tree reaches ``recall``."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def tree_prefixes(shingles: np.ndarray, trees: int, length: int) -> np.ndarray:
    """A hash of the first ``length`` MinHash values of each tree's path."""
    draws = mix(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(trees * length, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        part = shingles[at : at + 512]
        np.minimum(least, (draws[:, None] * part[None, :]).min(axis=1), out=least)
    paths = mix(least).reshape(trees, length)
    total = np.arange(trees, dtype=np.uint64)
    for i in range(length):
        total = mix(total * np.uint64(31) + paths[:, i])
    return total


def signatures(docs: DataFrame, trees: int, length: int) -> DataFrame:
    """``doc_id``, ``same`` (equal for equal sets of runs) and ``prefixes``; a document without
    words has null for both."""

    def compute(batch):
        same, prefixes = [], []
        for text in batch["text"]:
            runs = np.unique(shingle_hashes(word_hashes(text.as_py()), SHINGLE))
            if len(runs):
                same.append(np.array([len(runs), runs.sum(), mix(runs).sum()], np.uint64).tobytes())
                prefixes.append(tree_prefixes(runs, trees, length).view(np.int64))
            else:
                same.append(None)
                prefixes.append(None)
        return [pa.array(same, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))]

    fields = [StructField("same", BinaryType()), StructField("prefixes", ArrayType(LongType()))]
    return map_batches(docs.select("doc_id", "text"), ["doc_id"], fields, compute)


def connected(links: DataFrame) -> DataFrame:
    """The least id connected to each id: ``id``, ``least`` from links of ``a`` and ``b``.

    Every id takes the least label among its neighbours, and then that label's own label, until
    nothing changes; so the steps follow the logarithm of a chain's length.
    """
    both = materialize(
        links.where("a <> b").select("a", "b")
        .unionByName(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select("id", F.least("id", "m").alias("least")))
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "least"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("least").alias("near"))
        )
        step = labels.join(near, "id").select("id", F.col("least").alias("old"), F.least("least", "near").alias("new"))
        heads = labels.select(F.col("id").alias("new"), F.col("least").alias("head"))
        after = materialize(step.join(heads, "new", "left").select("id", "old", F.least("new", "head").alias("least")))
        labels = after.select("id", "least")
        if not after.where("old <> least").limit(1).count():
            return labels


def _neighbours(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have at least this Jaccard similarity."""
    sets = left + right
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    rows = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], columns[shared]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], np.unique(columns[order], return_inverse=True)[1]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    width = 4096
    for at in range(0, int(columns.max(initial=-1)) + 1, width):
        low, high = np.searchsorted(columns, [at, at + width])
        block = np.zeros((len(sets), width), dtype=np.float32)
        block[rows[low:high], columns[low:high] - at] = 1
        common += block[: len(left)] @ block[len(left) :].T
    together = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return common >= similarity * together - 1e-9


def _least_connected(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least id that each row (ids ``left``) and each column (ids ``right``) is connected to
    by the true cells of ``near``."""
    least_left, least_right = left.copy(), right.copy()
    waiting = near.any(axis=1)
    while waiting.any():
        rows, columns = np.zeros(len(left), bool), np.zeros(len(right), bool)
        new = np.array([np.argmax(waiting)])
        while len(new):
            rows[new] = True
            reached = np.flatnonzero(near[new].any(axis=0) & ~columns)
            columns[reached] = True
            new = np.flatnonzero(near[:, reached].any(axis=1) & ~rows)
        least_left[rows] = least_right[columns] = min(left[rows].min(), right[columns].min())
        waiting &= ~rows
    return least_left, least_right


def verified(candidates: DataFrame, similarity: float, block_rows: int = 512) -> DataFrame:
    """Compare all texts of each ``pool``, exactly.

    ``candidates`` has ``doc_id``, ``text``, ``pool`` and ``pool_size``. A pool is cut into
    blocks of about ``block_rows``, and each pair of blocks is one task's work. Returns, for
    each document and pair of blocks in which it has links, ``doc_id``, ``links`` and ``least``,
    the smallest document that the links of these blocks connect it to.
    """

    def shingled(batch):
        runs = (np.unique(shingle_hashes(word_hashes(t.as_py()), SHINGLE)) for t in batch["text"])
        return [pa.array([r.tobytes() for r in runs], pa.binary())]

    blocks = F.ceil(F.col("pool_size") / block_rows)
    sets = map_batches(
        candidates.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))),
        ["doc_id", "pool", "blocks", "block"], [StructField("runs", BinaryType())], shingled,
    )
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = sets.select("*", others.alias("other")).select(
        "doc_id", "block", "runs", "pool", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, of = table["doc_id"].to_numpy(), table["block"].to_numpy()
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        runs = [np.frombuffer(r.as_py(), np.uint64) for r in table["runs"]]
        a, b = np.flatnonzero(of == i), np.flatnonzero(of == j)
        none = np.zeros(0, np.int64)
        if not len(a) or not len(b):
            return pa.table({"doc_id": none, "links": none, "least": none})
        same = ids[a][:, None] == ids[b][None, :]
        near = _neighbours([runs[x] for x in a], [runs[x] for x in b], similarity) & ~same
        least_a, least_b = _least_connected(near | same, ids[a], ids[b])
        parts = [(ids[a], near.sum(axis=1), least_a)]
        if i != j:
            parts.append((ids[b], near.sum(axis=0), least_b))
        own, links, least = (np.concatenate(x) for x in zip(*parts))
        return pa.table({"doc_id": own[links > 0], "links": links[links > 0], "least": least[links > 0]})

    return paired.groupBy("pool", "i", "j").applyInArrow(compare, "doc_id long, links long, least long")


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose five-word runs have at least this Jaccard similarity.

    Returns a row for each document: ``doc_id``; ``class_id``, the least document connected to
    it by such links; ``text_id``, the least document with the same set of runs; and
    ``n_links``, the number of different texts that it is linked to. A text of fewer than five
    words is one run. Null texts and texts without words have no links. ``doc_id`` must be
    unique; rows without one are left out.
    """
    docs = docs.where("doc_id is not null")
    length = prefix_length(TREES, DEPTH, similarity, RECALL)
    signed = materialize(signatures(docs, TREES, length))
    texts = signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("text_id"))
    member = materialize(
        signed.select("doc_id", "same").join(texts, "same", "left")
        .select("doc_id", F.coalesce("text_id", "doc_id").alias("text_id"))
    )
    paths = signed.join(member.where("doc_id = text_id").select("doc_id"), "doc_id", "left_semi").select(
        F.col("doc_id").alias("a"), F.explode("prefixes").alias("prefix")
    )
    shared = paths.groupBy("prefix").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    pools = connected(paths.join(shared, "prefix").select("a", "b"))
    sizes = pools.groupBy("least").agg(F.count("*").alias("pool_size"))
    pooled = materialize(pools.join(sizes, "least").select(F.col("id").alias("doc_id"), F.col("least").alias("pool"), "pool_size"))
    candidates = docs.select("doc_id", "text").join(broadcast_if_small(pooled, BROADCAST_ROWS), "doc_id")
    links = materialize(verified(candidates, similarity))
    groups = connected(links.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    linked = links.groupBy("doc_id").agg(F.sum("links").alias("n_links")).join(
        groups.withColumnRenamed("id", "doc_id"), "doc_id"
    ).withColumnRenamed("doc_id", "text_id")
    return member.join(linked, "text_id", "left").select(
        "doc_id", F.coalesce("least", "text_id").alias("class_id"), "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


@keeping_columns("doc_id", "text")
def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the least ``doc_id``;
    columns stay as they are. Rows without a ``doc_id`` are not compared and stay; rows that share one
    are one document, which stays or goes as a whole."""
    dropped = materialize(near_duplicate_groups(docs.select("doc_id", "text")).where("doc_id <> class_id").select("doc_id"))
    return docs.join(broadcast_if_small(dropped, BROADCAST_ROWS), "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
