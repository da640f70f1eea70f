"""Reproducible initial weights.

A weight depends only on its position, never on partitioning or on the order in
which tasks run. For network seed ``s``, widths ``w0-w1-...`` (units per layer,
output last), layer ``l``, unit ``u`` and input ``i`` (0 is the bias) the key is

    s ':' w0 '-' w1 ... ':' l ':' u ':' i

``h`` is the first 8 hex digits of the MD5 of the key read as an unsigned integer,
and the weight is ``r * (2 * h / 2**32 - 1)``, uniform on ``[-r, r)``.

The same rule exists as a Spark expression (for weight tables built by jobs) and
as NumPy code (for the parameter-sized matrices the trainer keeps on the driver).
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def weight_key(seed: int, widths, layer: int, unit: int, inp: int) -> str:
    return f"{int(seed)}:{'-'.join(str(int(w)) for w in widths)}:{layer}:{unit}:{inp}"


def hashed_uniform(key: str, weight_range: float) -> float:
    h = int(hashlib.md5(key.encode("utf-8")).hexdigest()[:8], 16)
    return weight_range * (2.0 * h / TWO_POW_32 - 1.0)


def layer_shapes(n_inputs: int, widths) -> list[tuple[int, int]]:
    """``(units, inputs)`` of every layer; a layer matrix is ``units x (inputs + 1)``."""
    shapes = []
    prev = int(n_inputs)
    for w in widths:
        shapes.append((int(w), prev))
        prev = int(w)
    return shapes


def initial_layers(seed: int, widths, n_inputs: int, weight_range: float) -> list[np.ndarray]:
    """Initial weight matrices, column 0 the bias."""
    prefix = f"{int(seed)}:{'-'.join(str(int(w)) for w in widths)}:"
    layers = []
    for layer, (units, inputs) in enumerate(layer_shapes(n_inputs, widths)):
        mat = np.empty((units, inputs + 1), dtype=np.float64)
        for u in range(units):
            base = f"{prefix}{layer}:{u}:"
            for i in range(inputs + 1):
                digest = hashlib.md5((base + str(i)).encode("utf-8")).hexdigest()
                mat[u, i] = int(digest[:8], 16)
        layers.append(weight_range * (2.0 * mat / TWO_POW_32 - 1.0))
    return layers


def n_params(n_inputs: int, widths) -> int:
    return sum(u * (i + 1) for u, i in layer_shapes(n_inputs, widths))


def weight_expr(seed: Column, widths: Column, layer: Column, unit: Column, inp: Column,
                weight_range: Column) -> Column:
    """The hashed initial weight as a Spark expression."""
    key = F.concat_ws(
        ":",
        seed.cast("string"),
        F.array_join(F.transform(widths, lambda w: w.cast("string")), "-"),
        layer.cast("string"),
        unit.cast("string"),
        inp.cast("string"),
    )
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return weight_range * (F.lit(2.0) * h / F.lit(TWO_POW_32) - F.lit(1.0))
