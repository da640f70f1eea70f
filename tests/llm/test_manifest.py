"""Merkle proofs against a tree built the plain way. All rows are made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from neurospan.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _levels(row):
    """All levels of a tree, from the leaves to the root."""
    found = [row]
    while len(row) > 1:
        row = [_digest(*row[i : i + 2]) for i in range(0, len(row), 2)]
        found.append(row)
    return found


def _beside(levels, at):
    """Digests beside the path of a leaf, from its level up."""
    found = []
    for row in levels[:-1]:
        found += row[at ^ 1 : (at ^ 1) + 1]
        at >>= 1
    return found


def _expected(rows):
    """Leaf, subroot, root and siblings for each doc_id."""
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0]))
    groups = {}
    for doc_id, text, lang, source, n_chars in rows:
        groups.setdefault(lang, []).append((doc_id, _leaf((doc_id, source, lang, n_chars, text))))
    trees = [_levels([leaf for _, leaf in group]) for group in groups.values()]
    top = _levels([tree[-1][0] for tree in trees])
    return {
        doc_id: (leaf, tree[-1][0], top[-1][0], "".join(_beside(tree, i) + _beside(top, t)))
        for t, (group, tree) in enumerate(zip(groups.values(), trees)) for i, (doc_id, leaf) in enumerate(group)
    }


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    langs = ["en"] * 23 + ["é", "z"] + [None] * 5 + ["de"] * 8
    rows = [(i * 3 % 38, f"text é {i}" if i % 5 else None, lang, "" if i % 7 else None, i if i % 4 else None) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("tree", F.lit("kept"))
    proved = manifest.prove(docs, FIELDS, "doc_id", "lang", ["tree"])
    found = proved.withColumns({"beside": manifest.siblings("proof"), "again": manifest.folded("leaf", F.col("proof"))}).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.beside) for r in found} == _expected(rows)
    assert len(found) == len(rows) and all(r.again == r.root and r.tree == "kept" for r in found)
    wrong = proved.where(manifest.folded(F.sha2("leaf", 256), F.col("proof")) == F.col("root"))
    assert wrong.count() == 0


def test_one_row_no_row_and_equal_rows(spark):
    one = (None, None, None, None, None)
    row, = manifest.prove(spark.createDataFrame([one], DOCS), FIELDS, "doc_id", "lang").collect()
    assert row.leaf == row.subroot == row.root == _digest("-----") and row.proof == []
    assert manifest.prove(spark.createDataFrame([], DOCS), FIELDS, "doc_id", "lang").count() == 0
    same = manifest.prove(spark.createDataFrame([one] * 3, DOCS), FIELDS, "doc_id", "lang").collect()
    assert len(same) == 3 and len({r.root for r in same}) == 1


def test_missing_nodes_are_the_fewest():
    assert manifest.missing_nodes(np.array([0, 1, 2, 3]), 4) == []
    assert manifest.missing_nodes(np.array([2, 3]), 8) == [(1, 0), (2, 1)]
    assert manifest.missing_nodes(np.array([0, 6]), 7) == [(0, 1), (1, 1), (1, 2)]
