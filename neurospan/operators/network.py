"""Feed-forward networks: weights, forward passes and batch scoring.

A network is a list of layer matrices, ``units x (inputs + 1)`` with the bias in
column 0, one activation per layer, and an optional scaler (means and deviations
of inputs and outputs). The identity input layer is implicit. Networks without
hidden layers are linear models.

Forward passes over tables run as ``mapInArrow``: the model is parameter-sized
and travels with the task closure (Spark broadcasts large closures), each Arrow
batch becomes one matrix product per layer, and rows never leave their partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from neurospan.functions import activations as acts
from neurospan.functions.weights import initial_layers, layer_shapes
from neurospan.operators.arrow import list_column_to_matrix, matrix_to_list_column


@dataclass
class Scaler:
    x_mean: np.ndarray
    x_std: np.ndarray
    y_mean: np.ndarray
    y_std: np.ndarray

    @staticmethod
    def safe(std) -> np.ndarray:
        s = np.asarray(std, dtype=np.float64)
        return np.where((s == 0) | ~np.isfinite(s), 1.0, s)

    def scale_x(self, x: np.ndarray) -> np.ndarray:
        return (x - self.x_mean) / self.safe(self.x_std)

    def scale_y(self, y: np.ndarray) -> np.ndarray:
        return (y - self.y_mean) / self.safe(self.y_std)

    def unscale_y(self, y: np.ndarray) -> np.ndarray:
        return y * self.y_std + self.y_mean

    @staticmethod
    def fitted(x: np.ndarray, y: np.ndarray) -> Scaler:
        """Means and sample deviations of the rows; a deviation that is 0 or undefined becomes 1."""
        deviations = [Scaler.safe(v.std(axis=0, ddof=1) if len(v) > 1 else np.ones(v.shape[1])) for v in (x, y)]
        return Scaler(x.mean(axis=0), deviations[0], y.mean(axis=0), deviations[1])

    @staticmethod
    def from_row(row) -> Scaler:
        return Scaler(
            np.asarray(row["x_mean"], dtype=np.float64),
            np.asarray(row["x_std"], dtype=np.float64),
            np.asarray(row["y_mean"], dtype=np.float64),
            np.asarray(row["y_std"], dtype=np.float64),
        )


@dataclass
class Network:
    n_inputs: int
    widths: tuple[int, ...]
    activations: tuple[str, ...]
    layers: list[np.ndarray]
    scaler: Scaler | None = None
    model_id: str | None = None
    extra: dict = field(default_factory=dict)

    @staticmethod
    def initial(seed: int, n_inputs: int, widths: Sequence[int], activations: Sequence[str],
                weight_range: float = 0.7) -> Network:
        return Network(
            n_inputs,
            tuple(int(w) for w in widths),
            tuple(activations),
            initial_layers(seed, widths, n_inputs, weight_range),
        )

    @property
    def n_outputs(self) -> int:
        return self.widths[-1]

    def forward(self, x: np.ndarray, keep: bool = False):
        """Outputs of every layer for a ``rows x n_inputs`` matrix (already scaled)."""
        h = x
        outs = []
        for w, name in zip(self.layers, self.activations):
            z = h @ w[:, 1:].T + w[:, 0]
            h = acts.numpy_pair(name).value(z)
            if keep:
                outs.append(h)
        return outs if keep else h

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Target-unit predictions: scale inputs, run all layers, unscale outputs."""
        if self.scaler is not None:
            x = self.scaler.scale_x(x)
        out = self.forward(x)
        if self.scaler is not None:
            out = self.scaler.unscale_y(out)
        return out


def check_shapes(net: Network) -> None:
    for w, (units, inputs) in zip(net.layers, layer_shapes(net.n_inputs, net.widths)):
        if w.shape != (units, inputs + 1):
            raise ValueError(f"layer shape {w.shape} does not match {(units, inputs + 1)}")


def _forward_kernel(net: Network, x_col: str, mode: str, out_col: str):
    custom = acts.custom_pairs(net.activations)

    def kernel(batches):
        for name, pair in custom.items():
            acts._CUSTOM.setdefault(name, pair)
        for batch in batches:
            x, valid = list_column_to_matrix(batch.column(x_col), net.n_inputs)
            if mode == "predict":
                out = net.predict(x)
                col = matrix_to_list_column(out, valid)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, col], names=[*batch.schema.names, out_col]
                )
            else:
                xs = net.scaler.scale_x(x) if net.scaler is not None else x
                outs = net.forward(xs, keep=True)
                keep = np.flatnonzero(valid)
                n_layers = len(outs)
                idx = np.repeat(keep, n_layers)
                layer_ids = np.tile(np.arange(n_layers, dtype=np.int32), len(keep))
                cols = [batch.column(c).take(pa.array(idx)) for c in batch.schema.names
                        if c != x_col]
                names = [c for c in batch.schema.names if c != x_col]
                values = np.concatenate(outs, axis=1)[keep].reshape(-1)
                sizes = np.tile(np.array([h.shape[1] for h in outs], dtype=np.int32), len(keep))
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                out_arr = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [*cols, pa.array(layer_ids, type=pa.int32()), out_arr],
                    names=[*names, "layer", out_col],
                )

    return kernel


def predict_column(df: DataFrame, net: Network, x_col: str = "features",
                   out_col: str = "pred") -> DataFrame:
    """Append ``out_col``: target-unit predictions; null where the input is not finite."""
    check_shapes(net)
    schema = T.StructType(
        [*df.schema.fields, T.StructField(out_col, T.ArrayType(T.DoubleType()), True)]
    )
    return df.mapInArrow(_forward_kernel(net, x_col, "predict", out_col), schema)


def layer_outputs(df: DataFrame, net: Network, x_col: str = "features",
                  out_col: str = "output") -> DataFrame:
    """One row per (valid input row, layer) with that layer's output vector (scaled units)."""
    check_shapes(net)
    fields = [f for f in df.schema.fields if f.name != x_col]
    schema = T.StructType(
        [*fields, T.StructField("layer", T.IntegerType(), False),
         T.StructField(out_col, T.ArrayType(T.DoubleType()), True)]
    )
    return df.mapInArrow(_forward_kernel(net, x_col, "layers", out_col), schema)


# ------------------------------------------------------------- expression forms


def affine_expr(x: "F.Column", weights: np.ndarray) -> "F.Column":
    """``z = W . [1, x]`` as an expression; ``weights`` is a literal matrix."""
    w_lit = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in weights])
    x1 = F.concat(F.array(F.lit(1.0)), x)
    return F.transform(
        w_lit,
        lambda row: F.aggregate(F.zip_with(row, x1, lambda a, b: a * b), F.lit(0.0),
                                lambda acc, v: acc + v),
    )


def network_long_weights(net_rows: DataFrame) -> DataFrame:
    """Long form ``(model_id, layer, unit, input, weight)`` of stored layer matrices."""
    units = net_rows.select("model_id", "layer", F.posexplode("weights").alias("unit", "row"))
    return units.select(
        "model_id", "layer", "unit", F.posexplode("row").alias("input", "weight")
    )


def layers_from_rows(rows) -> list[np.ndarray]:
    """Layer matrices from collected ``(layer, weights)`` rows of one model."""
    ordered = sorted(rows, key=lambda r: r["layer"])
    return [np.asarray(r["weights"], dtype=np.float64) for r in ordered]


def _keyed_kernel(nets: dict, key_col: str, x_col: str, out_col: str):
    custom = acts.custom_pairs({n for net in nets.values() for n in net.activations})

    def kernel(batches):
        for name, pair in custom.items():
            acts._CUSTOM.setdefault(name, pair)
        for batch in batches:
            keys = batch.column(key_col).to_numpy(zero_copy_only=False)
            n = batch.num_rows
            width = max(net.n_outputs for net in nets.values())
            out = np.zeros((n, width))
            valid = np.zeros(n, dtype=bool)
            col = batch.column(x_col)
            for key in np.unique(keys.astype(object)):
                net = nets.get(key)
                if net is None:
                    continue
                rows = np.flatnonzero(keys == key)
                x, ok = list_column_to_matrix(col.take(pa.array(rows)), net.n_inputs)
                out[rows, : net.n_outputs] = net.predict(x)
                valid[rows] = ok
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, matrix_to_list_column(out, valid)],
                names=[*batch.schema.names, out_col],
            )

    return kernel


def predict_keyed(df: DataFrame, key_col: str, nets: dict, x_col: str = "features",
                  out_col: str = "pred") -> DataFrame:
    """Predictions where each row uses the network of its key (all of equal output width)."""
    for net in nets.values():
        check_shapes(net)
    schema = T.StructType(
        [*df.schema.fields, T.StructField(out_col, T.ArrayType(T.DoubleType()), True)]
    )
    return df.mapInArrow(_keyed_kernel(nets, key_col, x_col, out_col), schema)
