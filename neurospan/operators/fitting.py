"""One network's full-batch training, over rows that a task holds in memory.

One epoch of a candidate:

1. record MSE, MEE and accuracy per role at the weights W, in target units;
2. from the second record on, stop if the relative change of the fit rows' MSE is below the
   tolerance (percent, 0 = off, a previous MSE of 0 never stops), or if the MSE exceeds the
   divergence limit or is not finite; stop after recording the last epoch;
3. otherwise D = decay * W; W' = W + momentum * V; G = sum over fit rows of the descent direction
   of half the squared error at W', in standardized units; S = eta * G (divided by the number of
   fit rows for the mean gradient); W = W' + S - D; V = momentum * V + S.

V starts at zero.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from neurospan.functions import activations as acts
from neurospan.functions.weights import initial_layers
from neurospan.operators.network import Network, Scaler

#: Rows that go through a network at once, few enough for all layers to stay in the cache.
CHUNK_ROWS = 512


@dataclass
class Candidate:
    model_id: str
    group: str
    seed: int
    widths: tuple[int, ...]
    activations: tuple[str, ...]
    eta: float
    decay: float
    momentum: float
    max_epochs: int
    tolerance: float = 0.0
    weight_range: float = 0.7
    init: list[np.ndarray] | None = None
    meta: dict = field(default_factory=dict)

    def initial(self, n_inputs: int) -> list[np.ndarray]:
        if self.init is not None:
            return self.init
        return initial_layers(self.seed, self.widths, n_inputs, self.weight_range)


@dataclass
class TrainConfig:
    n_inputs: int
    n_outputs: int
    roles: tuple[str, ...]
    standardize: bool = True
    mean_gradient: bool = True
    divergence_limit: float = 1e4
    threshold: float = 0.5
    keep_curves: bool = True  # else only the last epoch's record is kept


class History:
    """What each recorded epoch gave. ``history[epoch][role]`` is ``(n, mse, mee, accuracy)``; the role
    ``fit`` covers all fit rows."""

    def __init__(self, roles: Sequence[str], values: np.ndarray):
        self.roles, self.values = (*roles, "fit"), values

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, epoch: int) -> dict[str, tuple[float, float, float, float]]:
        return {role: tuple(map(float, record)) for role, record in zip(self.roles, self.values[epoch])}


@dataclass
class FitResult:
    candidate: Candidate
    initial: list[np.ndarray]
    layers: list[np.ndarray]
    scaler: Scaler | None
    epochs: int
    status: str
    history: History
    velocity: list[np.ndarray] | None = None

    def network(self) -> Network:
        c = self.candidate
        return Network(len(self.layers[0][0]) - 1, tuple(c.widths), tuple(c.activations),
                       self.layers, self.scaler, c.model_id)

    def last(self, role: str) -> tuple[float, float, float, float]:
        return self.history[len(self.history) - 1][role]


def stop_reason(epoch: int, previous: float | None, current: float, candidate: Candidate,
                cfg: TrainConfig) -> str | None:
    """Why training ends after this record of the fit rows' MSE, or None if it goes on."""
    if epoch >= 1:
        if not math.isfinite(current) or current > cfg.divergence_limit:
            return "diverged"
        if (candidate.tolerance > 0 and previous != 0 and math.isfinite(previous)
                and abs((previous - current) / previous) * 100.0 < candidate.tolerance):
            return "converged"
    return "finished" if epoch >= candidate.max_epochs else None


class _Layer:
    """A layer's activation, and the arrays that its passes write to, chunk after chunk: new ones for
    each chunk would cost more than the sums. They have a column for each row of data.

    Inputs and outputs begin with a row of ones, which the biases are multiplied with.
    """

    def __init__(self, units: int, activation: str, columns: int):
        self.pair = acts.numpy_pair(activation)
        self.outputs = np.ones((units + 1, columns))
        self.delta = np.empty((units, columns))
        self.sums = None

    def forward(self, w: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        outputs = self.outputs[:, :inputs.shape[1]]
        sums = np.matmul(w, inputs, out=outputs[1:])
        if self.pair.in_place is not None:
            self.pair.in_place.value(sums)
        else:
            self.sums = sums.copy()
            outputs[1:] = self.pair.value(self.sums.T).T
        return outputs

    def scale(self, delta: np.ndarray, outputs: np.ndarray) -> None:
        """Multiply by the derivative at the last pass, whose outputs may be lost."""
        if self.pair.in_place is not None:
            self.pair.in_place.derivative(outputs)
            delta *= outputs
        else:
            delta *= self.pair.derivative_at(self.sums.T, outputs.T).T


@dataclass
class _Chunk:
    x: np.ndarray  # ones, then the inputs: a column for each row of data
    y: np.ndarray
    y_scaled: np.ndarray  # a column for each row of data
    fit: int
    starts: np.ndarray  # where each role's rows begin
    roles: np.ndarray
    counts: np.ndarray
    times: np.ndarray | None


class TrainingRows:
    """Rows of one group, prepared for many passes.

    ``roles`` are indexes into the configured roles, -1 for any other. Rows are put in an order
    that depends on their values only, so results don't depend on how Spark dealt them.
    ``times`` says how many equal rows each one stands for; without it, each is one row.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, roles: np.ndarray, fit: np.ndarray,
                 scaler: Scaler | None, cfg: TrainConfig, times: np.ndarray | None = None):
        self.cfg, self.scaler = cfg, scaler
        order = np.lexsort((*y.T, *x.T, roles, ~fit))
        x, y, roles, fit = x[order], y[order], roles[order], fit[order]
        times = None if times is None else times[order]
        y_scaled, self.y_variance = y, 1.0
        if scaler is not None:
            self.y_variance = Scaler.safe(scaler.y_std) ** 2
            x, y_scaled = scaler.scale_x(x), scaler.scale_y(y)
        n_fit = int(fit.sum())
        self.n_fit = np.float64(n_fit if times is None else times[:n_fit].sum())
        cuts = [*range(0, n_fit, CHUNK_ROWS), *range(n_fit, len(x), CHUNK_ROWS), len(x)]
        self.chunks = []
        for lo, hi in itertools.pairwise(cuts):
            own = roles[lo:hi]
            starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            counts = np.diff(np.append(starts, hi - lo)) if times is None else np.add.reduceat(times[lo:hi], starts)
            inputs = np.vstack((np.ones(hi - lo), x[lo:hi].T))
            wanted = np.ascontiguousarray(y_scaled[lo:hi].T)
            self.chunks.append(_Chunk(inputs, y[lo:hi], wanted, int(lo < n_fit), starts,
                                      own[starts], counts, None if times is None else times[lo:hi]))

    def layers(self, candidate: Candidate) -> list[_Layer]:
        columns = max((chunk.x.shape[1] for chunk in self.chunks), default=0)
        return [_Layer(units, name, columns) for units, name in zip(candidate.widths, candidate.activations)]

    def errors(self, weights: list[np.ndarray], layers: list[_Layer], fit: bool) -> np.ndarray:
        """Over the rows inside or outside the ``fit``, for each role: their number, and the sums of
        squared errors, of errors, and of right labels (of networks with one output)."""
        sums = np.zeros((len(self.cfg.roles) + 1, 4))
        for chunk in self.chunks:
            if chunk.fit != fit:
                continue
            out = chunk.x
            for w, layer in zip(weights, layers):
                out = layer.forward(w, out)
            out = out[1:].T
            if self.scaler is not None:
                out = out * Scaler.safe(self.scaler.y_std) + self.scaler.y_mean
            parts = np.zeros((len(out), 3))
            error = chunk.y - out
            np.einsum("ij,ij->i", error, error, out=parts[:, 0])
            np.sqrt(parts[:, 0], out=parts[:, 1])
            if self.cfg.n_outputs == 1:
                parts[:, 2] = (out[:, 0] >= self.cfg.threshold) == chunk.y[:, 0]
            if chunk.times is not None:
                parts *= chunk.times[:, None]
            sums[chunk.roles, 0] += chunk.counts
            sums[chunk.roles, 1:] += np.add.reduceat(parts, chunk.starts, axis=0)
        return sums

    def record(self, weights: list[np.ndarray], layers: list[_Layer]) -> np.ndarray:
        """For each role, and for all fit rows: ``(n, mse, mee, accuracy)``."""
        fitted, others = (self.errors(weights, layers, fit) for fit in (True, False))
        record = np.concatenate(((others + fitted)[:-1], fitted.sum(axis=0, keepdims=True)))
        record[:, 1:] /= record[:, :1]
        return record

    def fit_error(self, weights: list[np.ndarray], layers: list[_Layer]) -> float:
        """Mean squared error of the fit rows, which is all that an epoch without a record needs."""
        squares = 0.0
        for chunk in self.chunks:
            if not chunk.fit:
                continue
            out = chunk.x
            for w, layer in zip(weights, layers):
                out = layer.forward(w, out)
            error = out[1:]
            error -= chunk.y_scaled
            squares += np.einsum("ij,ij->i", error, error if chunk.times is None else error * chunk.times)
        return float(np.sum(squares * self.y_variance) / self.n_fit)

    def add_gradient(self, weights: list[np.ndarray], layers: list[_Layer], grads: list[np.ndarray]) -> None:
        """Add the summed descent direction of half the squared error over the fit rows to ``grads``."""
        for chunk in self.chunks:
            if not chunk.fit:
                continue
            outs = [chunk.x]
            for w, layer in zip(weights, layers):
                outs.append(layer.forward(w, outs[-1]))
            columns = chunk.x.shape[1]
            delta = np.subtract(chunk.y_scaled, outs[-1][1:], out=layers[-1].delta[:, :columns])
            if chunk.times is not None:
                delta *= chunk.times
            for i in range(len(weights) - 1, -1, -1):
                if layers[i].pair.name != "Id":
                    layers[i].scale(delta, outs[i + 1][1:])
                grads[i] += delta @ outs[i].T
                if i:
                    delta = np.matmul(weights[i][:, 1:].T, delta, out=layers[i - 1].delta[:, :columns])


def fit_network(candidate: Candidate, rows: TrainingRows) -> FitResult:
    """Train one candidate to its end."""
    cfg, layers = rows.cfg, rows.layers(candidate)
    initial = candidate.initial(cfg.n_inputs)
    # all layers lie in one array, so that each step of an update is one operation
    w = np.concatenate([layer.ravel() for layer in initial])
    v, ahead, step = np.zeros_like(w), np.empty_like(w), np.empty_like(w)
    ends = np.cumsum([layer.size for layer in initial])[:-1]
    weights, velocity, weights_ahead, grads = (
        [part.reshape(layer.shape) for part, layer in zip(np.split(flat, ends), initial)]
        for flat in (w, v, ahead, step))
    records, previous = [], None
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):  # of networks that diverge
        rate = candidate.eta / rows.n_fit if cfg.mean_gradient else candidate.eta
        for epoch in itertools.count():
            if cfg.keep_curves:
                records.append(rows.record(weights, layers))
                current = float(records[-1][-1, 1])
            else:
                current = rows.fit_error(weights, layers)
            status = stop_reason(epoch, previous, current, candidate, cfg)
            if status:
                records = records or [rows.record(weights, layers)]
                return FitResult(candidate, initial, weights, rows.scaler, epoch, status,
                                 History(cfg.roles, np.stack(records)), velocity)
            previous = current
            np.multiply(v, candidate.momentum, out=ahead)
            ahead += w
            step.fill(0.0)
            rows.add_gradient(weights_ahead, layers, grads)
            step *= rate
            ahead += step
            w *= candidate.decay
            np.subtract(ahead, w, out=w)
            v *= candidate.momentum
            v += step
