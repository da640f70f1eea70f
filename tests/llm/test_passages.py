"""Repeated passages against a search of all windows. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from neurospan.llm import passages


def _plain(docs, width):
    """The words that stay in each document, found by comparing all windows."""
    words = {i: (t or "").encode().split() for i, t in docs}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][at : at + width]), i)
    kept = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - width + 1):
            if first[tuple(own[at : at + width])] < i:
                gone.update(range(at, at + width))
        kept[i] = (len(own), len(gone), b" ".join(w for at, w in enumerate(own) if at not in gone).decode())
    return kept


@pytest.mark.parametrize("width", [2, 8, 50])
def test_passages_equal_a_search_of_all_windows(spark, width):
    pick = random.Random(width)
    prose = lambda n: [pick.choice("river stone Garden, ünd window x letter music".split(" ")) + str(pick.randrange(9)) for _ in range(n)]
    shared = [prose(width + extra) for extra in (-1, 0, 1, 3 * width)]
    docs = [(0, None), (1, ""), (2, " \t\n"), (3, "a " * 5 * width), (4, "a\n" * 4 * width), (5, " ".join(prose(width)))]
    for i in range(10, 60):
        parts = [prose(pick.randrange(2 * width)), pick.choice(shared), prose(pick.randrange(9)), pick.choice(shared)]
        docs.append((i * 7 % 101 + 10, pick.choice([" ", "\r\n", "  "]).join(w for p in parts for w in p)))
    docs += [(200 + i, docs[20][1]) for i in range(30)]
    found = passages.remove_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), width)
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()}
    assert rows == _plain(docs, width)


def test_rows_without_an_id_or_with_the_same_one(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = [(1, text), (1, text), (2, text), (2, text + " end"), (None, text)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, found int")
    rows = passages.remove_passages(table).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept) for r in rows) == [(0, 0, text), (1, 0, text), (1, 0, text), (2, 60, ""), (2, 60, "end")]
    assert passages.remove_passages(table.limit(0)).count() == 0


def test_covers_hold_every_difference():
    for period, cover in passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    values = np.arange(200, dtype=np.uint64)
    for shift in range(31):  # equal windows at any two places share an anchor
        left, right = (set(passages.anchors(v, 50)[1]) for v in (values[100:150], np.append(np.full(shift, 999, np.uint64), values[100:150])))
        assert left & right
