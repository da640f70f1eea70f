"""The trainer: gradients against finite differences, one update by hand, and the
in-task and data-parallel paths against each other.

Inputs are small made-up tables built here: a smooth target of the features plus
a few odd rows (a null feature, a NaN target, a short array) that must be ignored.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pytest

from neurospan.functions.activations import BUILTIN_ACTIVATIONS, numpy_pair
from neurospan.functions.weights import initial_layers, n_params
from neurospan.operators.training import (
    Candidate, TrainConfig, _dealt_candidates, _forward, _gradient, chosen_spread, train,
)
from neurospan.plans.concepts import counted_inputs

N_X, N_Y = 3, 2


def _rows(n=120, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, N_X)) * np.array([1.0, 10.0, 0.01])
    y = np.stack([np.sin(x[:, 0]) + x[:, 1] / 10, x[:, 2] * 100 - x[:, 0]], axis=1)
    split = np.where(np.arange(n) % 4 == 0, "validation", "train")
    out = [("d", s, s == "train", [float(v) for v in xi], [float(v) for v in yi])
           for s, xi, yi in zip(split, x, y)]
    out += [
        ("d", "train", True, [None, 1.0, 2.0], [0.0, 0.0]),
        ("d", "train", True, [1.0, 1.0, 1.0], [float("nan"), 0.0]),
        ("d", "train", True, [1.0, 1.0], [0.0, 0.0]),
    ]
    return out


@pytest.fixture(scope="module")
def prepared(spark):
    schema = "group string, role string, fit boolean, x array<double>, y array<double>"
    return spark.createDataFrame(_rows(), schema).repartition(3)


def _half_sq_error(ws, names, x, y):
    _, hs = _forward([w[None] for w in ws], names, x)
    return 0.5 * float(((y - hs[-1][0]) ** 2).sum())


@pytest.mark.parametrize("names", [("Id",), ("Tanh", "Id"), ("Relu", "Sigmoid"),
                                   ("Tanh", "Sigmoid", "Id")])
def test_gradient_is_descent_direction_of_half_squared_error(names):
    rng = np.random.default_rng(3)
    widths = (4,) * (len(names) - 1) + (N_Y,)
    ws = initial_layers(5, widths, N_X, 0.7)
    x = rng.normal(size=(9, N_X))
    y = rng.normal(size=(9, N_Y))
    zs, hs = _forward([w[None] for w in ws], names, x)
    grads = _gradient([w[None] for w in ws], names, zs, hs, y)
    eps = 1e-6
    for layer, w in enumerate(ws):
        for (u, i) in [(0, 0), (w.shape[0] - 1, w.shape[1] - 1), (0, 1)]:
            plus = [m.copy() for m in ws]
            minus = [m.copy() for m in ws]
            plus[layer][u, i] += eps
            minus[layer][u, i] -= eps
            numeric = (_half_sq_error(plus, names, x, y)
                       - _half_sq_error(minus, names, x, y)) / (2 * eps)
            # the trainer adds the descent direction: minus the derivative
            assert grads[layer][0, u, i] == pytest.approx(-numeric, rel=1e-4, abs=1e-7)


def _config():
    return TrainConfig(N_X, N_Y, ("train", "validation"))


def _candidates(epochs=6):
    out = []
    for k, (eta, mom) in enumerate([(0.05, 0.0), (0.1, 0.7), (0.02, 0.5)]):
        out.append(Candidate(f"c{k}", "d", 11, (5, N_Y), ("Tanh", "Id"), eta, 0.001, mom,
                             epochs, 0.0, 0.7))
    out.append(Candidate("deep", "d", 12, (4, 3, N_Y), ("Relu", "Tanh", "Id"), 0.05, 0.0, 0.9,
                         epochs, 0.0, 0.5))
    return out


def test_training_in_tasks_equals_a_job_for_each_epoch(spark, prepared):
    in_task = train(prepared, _candidates(), _config(), spread="candidates")
    by_epoch = train(prepared, _candidates(), _config(), spread="epochs")
    for a, b in zip(in_task, by_epoch):
        assert a.candidate.model_id == b.candidate.model_id
        assert a.epochs == b.epochs and a.status == b.status
        for wa, wb in zip(a.layers, b.layers):
            np.testing.assert_allclose(wa, wb, rtol=1e-9, atol=1e-12)
        assert len(a.history) == len(b.history) == a.epochs + 1
        for ra, rb in zip(a.history.values, b.history.values):
            np.testing.assert_allclose(ra, rb, rtol=1e-9)


def test_one_update_by_hand(spark, prepared):
    cand = Candidate("one", "d", 11, (5, N_Y), ("Tanh", "Id"), 0.1, 0.01, 0.7, 1, 0.0, 0.7)
    res = train(prepared, [cand], _config())[0]
    assert res.epochs == 1 and res.status == "finished"
    good = [r for r in _rows() if r[2] and None not in r[3] and len(r[3]) == N_X
            and all(math.isfinite(v) for v in r[4])]
    x = np.array([r[3] for r in good])
    y = np.array([r[4] for r in good])
    xm, xs = x.mean(axis=0), x.std(axis=0, ddof=1)
    ym, ys = y.mean(axis=0), y.std(axis=0, ddof=1)
    ws = initial_layers(11, (5, N_Y), N_X, 0.7)
    stacked = [w[None] for w in ws]
    zs, hs = _forward(stacked, ("Tanh", "Id"), (x - xm) / xs)
    grads = _gradient(stacked, ("Tanh", "Id"), zs, hs, (y - ym) / ys)
    # velocity starts at zero, so the look-ahead point is W itself
    for layer, w in enumerate(ws):
        step = 0.1 * grads[layer][0] / len(good)
        expected = w + step - 0.01 * w
        np.testing.assert_allclose(res.layers[layer], expected, rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(res.velocity[layer], step, rtol=1e-9, atol=1e-12)
    # epoch 0 is the untrained model, measured on the fit rows in target units
    pred = hs[-1][0] * ys + ym
    mse0 = float(((y - pred) ** 2).sum(axis=1).mean())
    assert res.history[0]["fit"][1] == pytest.approx(mse0, rel=1e-9)
    assert res.history[0]["fit"][0] == len(good)


def test_tolerance_stops_and_divergence_is_reported(spark, prepared):
    calm = Candidate("calm", "d", 11, (5, N_Y), ("Tanh", "Id"), 1e-6, 0.0, 0.0, 50, 1.0, 0.7)
    wild = Candidate("wild", "d", 11, (5, N_Y), ("Relu", "Id"), 50.0, 0.0, 0.9, 50, 0.0, 0.7)
    calm_res, wild_res = train(prepared, [calm, wild], _config())
    assert calm_res.status == "converged" and calm_res.epochs == 1
    assert wild_res.status == "diverged" and wild_res.epochs < 50


def test_refit_rows_monitor_test_rows_in_the_smaller_refit(spark):
    from neurospan.plans.experiments import refit_rows

    split = spark.createDataFrame(
        [(1, "train", [1.0], [1.0]), (2, "validation", [2.0], [2.0]), (3, "test", [3.0], [3.0])],
        "datanumber long, split string, features array<double>, target array<double>",
    )
    got = sorted((r["group"], r["role"], r["fit"]) for r in refit_rows(split).collect())
    assert got == [
        ("all", "test", True), ("all", "train", True), ("all", "validation", True),
        ("fit", "test", False), ("fit", "train", True), ("fit", "validation", True),
    ]


def test_few_candidates_share_out_large_groups():
    assert chosen_spread(520_000, 1, 8) == chosen_spread(2_000_000, 100, 8) == "epochs"
    assert chosen_spread(520_000, 100, 8) == chosen_spread(5_000, 1, 8) == "candidates"


@pytest.mark.parametrize("cores", [8, 12])
def test_a_search_keeps_all_cores_busy_to_its_end(cores):
    nets = [Candidate(f"{width}/{k}", "d", 1, (width, width, 3), ("Tanh", "Tanh", "Id"), 0.1, 0.0, 0.5, 500)
            for width in (45, 50, 55) for k in range(27)]
    work = [n_params(12, net.widths) for net in nets]
    tasks = _dealt_candidates(nets, TrainConfig(12, 3, ("train",)), {"d": 40_000}, cores)
    assert sorted(i for task in tasks for i in task) == list(range(len(nets)))
    assert len(tasks) <= 4 * cores, "each task reads all rows"
    busy = [0] * cores
    for task in tasks:  # the first idle core takes the next task
        heapq.heappush(busy, heapq.heappop(busy) + sum(work[i] for i in task))
    assert max(busy) <= 1.1 * sum(work) / cores


@pytest.mark.parametrize("name", BUILTIN_ACTIVATIONS)
def test_activations_in_place_give_the_same(name):
    pair = numpy_pair(name)
    sums = np.array([[-800.0, -3.0, -1e-9, 0.0], [1e-9, 0.7, 800.0, math.nan]])
    if pair.in_place is not None:
        values = sums.copy()
        pair.in_place.value(values)
        np.testing.assert_allclose(values, pair.value(sums), rtol=1e-12, atol=1e-15)
        pair.in_place.derivative(values)
        finite = ~np.isnan(sums)
        np.testing.assert_allclose(values[finite], pair.derivative(sums)[finite], rtol=1e-12, atol=1e-15)


def test_counted_inputs_train_like_all_lines(spark):
    """Made-up lines with few different inputs: each is kept once, and the fit is the same."""
    lines = [("c", "test" if i % 5 == 0 else "train", i % 5 != 0, [float(i % 2), float(i % 3 == 0)], [float(i % 7 < 3)])
             for i in range(2000)]
    rows = spark.createDataFrame(lines, "group string, role string, fit boolean, x array<double>, y array<double>")
    counted = counted_inputs(rows)
    assert counted.count() == len({str(line) for line in lines}) == 16
    cfg = TrainConfig(2, 1, ("train", "test"), standardize=False)
    net = Candidate("m", "c", 1, (3, 1), ("Relu", "Sigmoid"), 0.5, 0.001, 0.9, 40)
    (want,), (got,) = train(rows, [net], cfg), train(counted, [net], cfg)
    assert len(got.history) == 41
    for role in ("train", "test", "fit"):
        assert got.last(role) == pytest.approx(want.last(role), rel=1e-9)
    for a, b in zip(got.layers, want.layers):
        assert np.allclose(a, b, rtol=1e-9, atol=1e-12)
    with pytest.raises(ValueError):
        train(counted, [net], TrainConfig(2, 1, ("train", "test")))
