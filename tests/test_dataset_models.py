"""One network per dataset, the best seed per dataset, and the search for classifiers.

All rows and networks are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from neurospan.operators.fitting import Candidate, TrainConfig
from neurospan.operators.network import Network
from neurospan.operators.training import train
from neurospan.plans.concepts import search_classifiers
from neurospan.plans.scoring import score_by_best_seed

CFG = TrainConfig(2, 1, ("train",))
LIKE = Candidate("m", "", 3, (4, 1), ("Tanh", "Id"), 0.1, 0.0, 0.5, 15)


def _examples(spark, groups):
    pick = np.random.default_rng(1)
    rows = []
    for name, n in groups:
        for x in pick.normal(size=(n, 2)):
            rows.append((name, [float(v) for v in x], [float(x[0] * x[1])]))
    rows.append((groups[0][0], [None, 1.0], [0.0]))
    return spark.createDataFrame(rows, "group string, x array<double>, y array<double>").repartition(3)


def _constant(value, name):
    """A network without hidden layers that always gives ``value``."""
    return Network(1, (1,), ("Id",), [np.array([[value, 0.0]])], None, name)


def test_the_seed_with_the_lowest_error_scores_a_dataset(spark):
    examples = spark.createDataFrame(
        [("low", [0.0], [1.0]), ("low", [0.0], [2.0]), ("high", [0.0], [9.0]), ("tie", [0.0], [5.0])],
        "dataset string, features array<double>, target array<double>")
    rows = spark.createDataFrame([(1, "low", [0.0]), (2, "high", [0.0]), (3, "tie", [0.0]), (4, "new", [0.0]), (5, "low", [None])],
                                 "row_id long, dataset string, features array<double>")
    tested = {1: _constant(2.0, "t1"), 2: _constant(8.0, "t2"), 3: _constant(float("nan"), "t3"), 4: _constant(9.0, "t4")}
    final = {1: _constant(10.0, "f1"), 2: _constant(20.0, "f2"), 3: _constant(30.0, "f3")}
    found = {r[0]: tuple(r)[1:] for r in score_by_best_seed(examples, rows, tested, final).collect()}
    assert found == {
        1: ("low", 1, 0.5, "f1", [10.0]), 2: ("high", 2, 1.0, "f2", [20.0]), 3: ("tie", 1, 3.0, "f1", [10.0]),
        4: ("new", None, None, None, None), 5: ("low", 1, 0.5, "f1", None),
    }
    assert [r.seed for r in score_by_best_seed(examples, rows, {}, final).collect()] == [None] * 5


def test_ties_between_classifiers_go_to_the_earlier_candidate(spark):
    # concept 1: every label is 0, so every candidate soon labels all lines right
    lines = [(i, 1, "train", [float(i % 2), float(1 - i % 2)], 0.0) for i in range(20)]
    lines += [(100, 1, "test", [1.0, 0.0], 0.0), (101, 1, "test", [0.0, 1.0], 1.0), (200, 2, "train", [1.0], 0.0), (300, 3, "test", [], 0.0)]
    encoded = spark.createDataFrame(lines, "line_id long, concept int, file_kind string, indicators array<double>, label double")
    best, (refit,) = search_classifiers(encoded, epochs=30)
    assert sorted((r.candidate.widths[0], r.candidate.meta["comb"]) for r in best) == [(4, 0), (8, 27)]
    c = refit.candidate
    assert (c.meta["concept"], c.widths, c.eta, c.decay, c.momentum) == (1, (4, 1), 0.1, 0.0, 0.5)
    assert c.meta["validation_accuracy"] == 1.0 and refit.last("test")[3] == 0.5 and refit.last("fit")[0] == 20
