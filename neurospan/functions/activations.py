"""Activation functions, each a value and its derivative.

Every activation exists twice, with the same meaning:

* as Spark column expressions (``column_pair``), used when an activation is applied
  to table columns and stays inside whole-stage code generation;
* as a vectorized NumPy pair (``numpy_pair``), used by the batched forward and
  backward kernels that run on Arrow batches inside tasks.

Built-in names are the ones stored with models: ``Id``, ``Relu``, ``Sigmoid`` and
``Tanh``. ``Tanh`` is the half-slope hyperbolic tangent ``tanh(a*x/2)``, so at the
default slope it is ``tanh(x/2)``, not ``tanh(x)``.

Users' own pairs are ``NumpyActivation`` objects. One that a module defines is used by its
import name, ``package.module:NAME``. That name is stored with a network, so loading the network
restores its activation (and imports the module: load only networks that you trust). Others are
added with ``register_activation``, for this session only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BUILTIN_ACTIVATIONS = ("Tanh", "Relu", "Sigmoid", "Id")


@dataclass(frozen=True)
class InPlace:
    """An activation that writes over its argument: ``value`` over sums, ``derivative`` over values."""

    value: Callable[[np.ndarray], object]
    derivative: Callable[[np.ndarray], object]


@dataclass(frozen=True)
class NumpyActivation:
    """A vectorized activation: ``value(z)`` and ``derivative(z)`` on arrays.

    ``derivative_from_value(h)``, when set, gives the derivative from the output
    ``h = value(z)``; backward passes use it to avoid evaluating the function twice.
    ``in_place``, when set, does the same without new arrays.
    """

    name: str
    value: Callable[[np.ndarray], np.ndarray]
    derivative: Callable[[np.ndarray], np.ndarray]
    derivative_from_value: Callable[[np.ndarray], np.ndarray] | None = None
    in_place: InPlace | None = None

    def derivative_at(self, z: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Derivative at ``z`` whose value ``h`` is already known."""
        if self.derivative_from_value is not None:
            return self.derivative_from_value(h)
        return self.derivative(z)


def _np_identity(slope: float) -> NumpyActivation:
    return NumpyActivation("Id", lambda z: z, lambda z: np.ones_like(z),
                           lambda h: np.ones_like(h), InPlace(lambda z: None, lambda h: h.fill(1.0)))


def _np_relu(slope: float) -> NumpyActivation:
    def value(z):
        out = np.where(z > 0, z, 0.0)
        return np.where(np.isnan(z), z, out)

    # the output is positive exactly where the input is
    return NumpyActivation("Relu", value, lambda z: (z > 0).astype(np.float64),
                           lambda h: (h > 0).astype(np.float64))


def _np_sigmoid(slope: float) -> NumpyActivation:
    def value(z):
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.exp(-slope * z))

    def from_value(s):
        return slope * s * (1.0 - s)

    return NumpyActivation("Sigmoid", value, lambda z: from_value(value(z)), from_value)


def _np_tanh(slope: float) -> NumpyActivation:
    def value(z):
        # tanh(a*z/2) = 1 - 2 / (exp(a*z) + 1): one exponential is cheaper than tanh
        # on float64 and is exact to rounding; exp overflow gives 1, underflow -1
        e = np.multiply(z, slope)
        with np.errstate(over="ignore"):
            np.exp(e, out=e)
        e += 1.0
        np.divide(-2.0, e, out=e)
        e += 1.0
        return e

    def from_value(t):
        return slope / 2.0 * (1.0 - t * t)

    def over_sums(z):
        if slope != 2.0:
            z *= slope / 2.0
        np.tanh(z, out=z)

    def over_values(t):
        t *= t
        t *= -slope / 2.0
        t += slope / 2.0

    return NumpyActivation("Tanh", value, lambda z: from_value(value(z)), from_value, InPlace(over_sums, over_values))


_NUMPY_BUILDERS: dict[str, Callable[[float], NumpyActivation]] = {
    "Id": _np_identity,
    "Relu": _np_relu,
    "Sigmoid": _np_sigmoid,
    "Tanh": _np_tanh,
}

_CUSTOM: dict[str, NumpyActivation] = {}

#: z / (1 + |z|), an example of an activation used by its import name.
SOFTSIGN = NumpyActivation(f"{__name__}:SOFTSIGN", lambda z: z / (1 + np.abs(z)), lambda z: (1 + np.abs(z)) ** -2.0)


def register_activation(
    name: str,
    value: Callable[[np.ndarray], np.ndarray],
    derivative: Callable[[np.ndarray], np.ndarray],
) -> NumpyActivation:
    """Register a user activation pair under ``name``.

    Both callables take and return NumPy arrays of the same shape. A registered name
    can be used in network architectures like a built-in one; the pair travels to
    the executors with the kernel closure.
    """
    if name in _NUMPY_BUILDERS:
        raise ValueError(f"{name!r} is a built-in activation")
    act = NumpyActivation(name, value, derivative)
    _CUSTOM[name] = act
    return act


def known_activations() -> tuple[str, ...]:
    return BUILTIN_ACTIVATIONS + tuple(_CUSTOM)


def numpy_pair(name: str, slope: float = 1.0) -> NumpyActivation:
    if name in _NUMPY_BUILDERS:
        return _NUMPY_BUILDERS[name](slope)
    if name in _CUSTOM:
        return _CUSTOM[name]
    if ":" in name:
        module, attribute = name.split(":", 1)
        found = getattr(import_module(module), attribute)
        if not isinstance(found, NumpyActivation):
            raise TypeError(f"{name} is not an activation")
        return found
    raise KeyError(f"unknown activation {name!r}")


def custom_pairs(names) -> dict[str, NumpyActivation]:
    """The user pairs among ``names``, to ship to executors with a kernel."""
    return {n: _CUSTOM[n] for n in names if n in _CUSTOM}


# ---------------------------------------------------------------- column expressions


def identity_pair(x: Column) -> tuple[Column, Column]:
    """``x`` and derivative 1; null stays null."""
    return x, F.when(x.isNotNull(), F.lit(1.0))


def relu_pair(x: Column) -> tuple[Column, Column]:
    """``max(x, 0)`` and ``1 if x > 0 else 0``.

    Spark orders NaN above every number, so NaN is tested first: NaN keeps NaN as
    value and gets derivative 0. ``-0.0`` and ``0`` give ``0.0``. Null gives nulls.
    """
    value = F.when(F.isnan(x), x).when(x > 0, x).when(x.isNotNull(), F.lit(0.0))
    derivative = (
        F.when(F.isnan(x), F.lit(0.0)).when(x > 0, F.lit(1.0)).when(x.isNotNull(), F.lit(0.0))
    )
    return value, derivative


def sigmoid_pair(x: Column, slope: float = 1.0) -> tuple[Column, Column]:
    """``s = 1 / (1 + exp(-a*x))`` and ``a * s * (1 - s)``."""
    s = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-float(slope)) * x))
    return s, F.lit(float(slope)) * s * (F.lit(1.0) - s)


def tanh_pair(x: Column, slope: float = 1.0) -> tuple[Column, Column]:
    """``t = tanh(a*x/2)`` and ``a * (1 - t^2) / 2``."""
    t = F.tanh(F.lit(float(slope)) * x / F.lit(2.0))
    return t, F.lit(float(slope)) * (F.lit(1.0) - t * t) / F.lit(2.0)


def column_pair(name: str, x: Column, slope: float = 1.0) -> tuple[Column, Column]:
    """Value and derivative column of a built-in activation."""
    if name == "Id":
        return identity_pair(x)
    if name == "Relu":
        return relu_pair(x)
    if name == "Sigmoid":
        return sigmoid_pair(x, slope)
    if name == "Tanh":
        return tanh_pair(x, slope)
    raise KeyError(f"{name!r} has no column form; use a registered pair with apply_pair_udf")


def lambda_value(name: str, slope: float = 1.0) -> Callable[[Column], Column]:
    """The value half as a one-argument function, for ``F.transform``."""
    return lambda z: column_pair(name, z, slope)[0]


def lambda_derivative(name: str, slope: float = 1.0) -> Callable[[Column], Column]:
    return lambda z: column_pair(name, z, slope)[1]
