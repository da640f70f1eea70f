"""Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf, the digest of its fields. The leaves of a group (for example a language) form
a tree in the order of their ids, and the trees' roots, in the order of their groups, form one
more tree, whose root stands for the whole dataset. Two consecutive nodes give their parent; a
last node without a neighbour gives its parent alone. Digests are SHA-256 as hex text.

A proof lists the nodes beside a leaf's path to the root, so a reader who knows the root can
check one row without the others. All proofs of a stretch of leaves are made together (an octopus
multiproof): the task computes which nodes it can't derive from its own leaves, all of these are
fetched in one join, and with them it derives the inner nodes once and writes out each proof.

Leaves are dealt in stretches of ``STRETCH``, whatever the sizes of the groups, and only the top
node of a stretch goes into the levels above.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from neurospan.llm.common import broadcast_if_small, materialize
from neurospan.operators.ordering import global_rank

LEVELS = 12
#: Leaves whose proofs are made together.
STRETCH = 1 << LEVELS

PROOF = "array<struct<left: string, right: string>>"


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` for
    null, so that no two different rows give the same input."""
    texts = [f.cast("string") for f in fields]
    sizes = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(s, F.lit("-")) for s in sizes)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, leaf, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _digest(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def _height(size: int) -> int:
    return (size - 1).bit_length()


def missing_nodes(leaves: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The fewest nodes that give the root of a tree of ``size`` leaves together with the given
    ones. ``leaves`` are places in ascending order; nodes are pairs of level and place."""
    missing = []
    for level in range(_height(size)):
        beside = leaves ^ 1
        missing += [(level, int(i)) for i in np.setdiff1d(beside[beside < size], leaves)]
        leaves, size = np.unique(leaves >> 1), (size + 1) >> 1
    return missing


def proofs(leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> list[list[tuple[str, str]]]:
    """The proof of each leaf, from the leaves by place and their missing nodes: for each level, what
    stands left and right of the leaf's path."""
    known = fetched | {(0, place): digest for place, digest in leaves.items()}
    row, sizes = sorted(leaves), []
    for level in range(_height(size)):
        sizes.append(size)
        row, size = sorted({i >> 1 for i in row}), (size + 1) >> 1
        for i in row:
            known[level + 1, i] = _digest(known[level, 2 * i] + known.get((level, 2 * i + 1), ""))
    found = []
    for place in leaves:
        steps = []
        for level, width in enumerate(sizes):
            at = place >> level
            if at & 1:
                steps.append((known[level, at - 1], ""))
            else:
                steps.append(("", known[level, at + 1] if at + 1 < width else ""))
        found.append(steps)
    return found


def _parents(digests: Sequence[str]) -> list[str]:
    return [_digest("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]


def _table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _tops(leaves: DataFrame) -> DataFrame:
    """The top node of each stretch, and which nodes the stretch needs from elsewhere."""
    node = pa.struct([("level", pa.int32()), ("place", pa.int64())])
    schema = pa.schema([("tree", pa.int64()), ("stretch", pa.int64()), ("size", pa.int64()),
                        ("digest", pa.string()), ("missing", pa.list_(node))])

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, size = table["tree"][0].as_py(), table["size"][0].as_py()
        places, row = table["place"].to_numpy(), table["digest"].to_pylist()
        for _ in range(min(LEVELS, _height(size))):
            row = _parents(row)
        return _table([(tree, places[0] >> LEVELS, size, row[0], missing_nodes(places, size))], schema)

    return leaves.groupBy("tree", "stretch").applyInArrow(
        top, "tree long, stretch long, size long, digest string, missing array<struct<level: int, place: long>>"
    )


def _upper_nodes(tops: DataFrame, largest: int) -> DataFrame:
    """Every node from the stretches' top nodes up: ``tree``, ``level``, ``place``, ``digest``."""
    schema = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64()),
                        ("digest", pa.string()), ("size", pa.int64())])
    row = tops.select("tree", F.lit(LEVELS).alias("level"), F.col("stretch").alias("place"), "digest", "size")
    nodes, level = row, LEVELS

    def inner(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree, size, level = (table[c][0].as_py() for c in ("tree", "size", "level"))
        first, row, found = table["place"][0].as_py(), table["digest"].to_pylist(), []
        for up in range(level + 1, min(level + LEVELS, _height(size)) + 1):
            first, row = first >> 1, _parents(row)
            found += [(tree, up, first + i, digest, size) for i, digest in enumerate(row)]
        return _table(found, schema)

    while level < _height(largest):
        above = materialize(
            row.groupBy("tree", F.shiftright("place", LEVELS).alias("stretch"))
            .applyInArrow(inner, "tree long, level int, place long, digest string, size long")
        )
        level += LEVELS
        nodes, row = nodes.unionByName(above), above.where(F.col("level") == level)
    return nodes.drop("size")


def _proved(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs of all leaves, and the root of each tree.

    ``leaves`` has ``tree``, ``place`` (from 0), ``size`` of the tree, ``digest`` and ``row``. The
    proofs have ``tree``, ``digest``, ``row`` and ``proof``, the roots ``tree`` and ``root``.
    """
    leaves = leaves.withColumn("stretch", F.shiftright("place", LEVELS))
    tops = materialize(_tops(leaves))
    nodes = _upper_nodes(tops, tops.agg(F.max("size")).first()[0] or 0)
    wanted = tops.select("tree", "stretch", F.explode("missing").alias("node")).select("tree", "stretch", "node.*")
    fetched = wanted.join(nodes, ["tree", "level", "place"])
    schema = leaves.select("tree", "digest", "row").schema.add("proof", StructType.fromDDL(f"p {PROOF}")["p"].dataType)

    def write_out(own: pa.Table, others: pa.Table) -> pa.Table:
        places = own["place"].to_pylist()
        nodes = zip(others["level"].to_pylist(), others["place"].to_pylist())
        found = proofs(dict(zip(places, own["digest"].to_pylist())), own["size"][0].as_py(),
                       dict(zip(nodes, others["digest"].to_pylist()))) if places else []
        step = pa.struct([("left", pa.string()), ("right", pa.string())])
        return own.select(["tree", "digest", "row"]).append_column("proof", pa.array(found, pa.list_(step)))

    proved = leaves.groupBy("tree", "stretch").cogroup(fetched.groupBy("tree", "stretch")).applyInArrow(write_out, schema)
    roots = nodes.where("place = 0").groupBy("tree").agg(F.max_by("digest", "level").alias("root"))
    return proved, materialize(roots)


def prove(docs: DataFrame, fields: Sequence[str], key: str, group: str, kept: Sequence[str] = ()) -> DataFrame:
    """Digest, roots and proof for every row of ``docs``.

    ``fields`` are digested in their order. Rows are grouped by ``group`` (null is a group of its
    own, and the first) and ordered by ``key``, null first; rows with the same key are ordered by
    their digests. Returns ``key``, ``group`` and ``kept`` with ``leaf``, ``subroot`` (of the group),
    ``root`` (of all rows) and ``proof``, from the leaf's level up to the root. A table without
    rows gives none.
    """
    own = F.struct(*(F.col(c) for c in dict.fromkeys([key, group, *kept])))
    leaves = materialize(docs.select(
        F.col(group).alias("part"), F.col(key).alias("id"), row_digest(*map(F.col, fields)).alias("digest"), own.alias("row")
    ))
    ranked = global_rank(leaves, ["part", "id", "digest"])
    trees = materialize(ranked.groupBy("part").agg((F.min("rank") - 1).alias("tree"), F.count("*").alias("size")))
    sized = broadcast_if_small(trees.withColumnRenamed("part", "whole"))
    placed = ranked.join(sized, F.col("part").eqNullSafe(F.col("whole"))).select(
        "tree", (F.col("rank") - 1 - F.col("tree")).alias("place"), "size", "digest", "row"
    )
    below, subroots = _proved(placed)
    tops = global_rank(subroots, ["tree"]).select(
        F.lit(0).cast("long").alias("tree"), (F.col("rank") - 1).alias("place"), F.lit(subroots.count()).alias("size"),
        F.col("root").alias("digest"), F.col("tree").alias("row"),
    )
    above, root = _proved(tops)
    whole = root.first()
    above = materialize(above.select(
        F.col("row").alias("tree"), F.col("digest").alias("subroot"),
        F.lit(whole["root"] if whole else None).cast("string").alias("root"), F.col("proof").alias("above"),
    ))
    return below.join(broadcast_if_small(above), "tree").select(
        "row.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "above").alias("proof")
    )
