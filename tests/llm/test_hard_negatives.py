"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from neurospan.llm import hard_negatives


def _plain(rows, is_anchor, positives, negatives):
    found = set()
    for own, label, vector in rows:
        if not is_anchor(own):
            continue
        scores = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != own and len(v) == len(vector))
        for p_score, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and 50 * -p_score <= 100 * -s[0] <= 95 * -p_score][:negatives]
            found |= {(own, positive, rank, i, -p_score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("scale", [3, 200, 2**27])
def test_negatives_equal_a_comparison_of_all_pairs(spark, scale):
    pick = np.random.default_rng(scale)
    centers = pick.normal(size=(5, 24))
    rows = [(i, int(pick.integers(4)), [int(x) for x in (centers[i % 5] + pick.normal(size=24) / 3) * scale]) for i in range(300)]
    rows += [(300 + i, i % 2, rows[0][2]) for i in range(12)] + [(400, 1, [5]), (401, 1, [4]), (402, 2, [3]), (403, 7, [0] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, shard_rows=100, block_rows=20)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, lambda i: i % 10 == 0, 5, 3)
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0


def test_embeddings_that_take_no_part(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.0]), (2, 2, [0.8, 0.5]), (3, None, [0.8, 0.0]), (4, 2, None), (5, 2, [0.8, None]),
            (6, 2, [0.8, float("nan")]), (7, 2, [float("inf"), 0.0]), (8, 2, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    row, = hard_negatives.embedding_negatives(vectors).collect()
    assert tuple(row) == (0, 1, 1, 2, 256 * 230, 256 * 204)


def test_summaries_bound_every_product():
    pick = np.random.default_rng(1)
    left, right = pick.normal(size=(2, 50, 13))
    for segments in (1, 4, 16):
        (a, b), (c, d) = hard_negatives.summarize(left, segments), hard_negatives.summarize(right, segments)
        assert (np.abs(left @ right.T - a @ c.T) <= b @ d.T + 1e-9).all()
