"""Small column helpers shared by readers and operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(POS_INF))


def all_finite(cols: Sequence[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & is_finite(c)
    return out


def array_all_finite(arr: Column) -> Column:
    """True when an array is non-null and every element is finite."""
    return arr.isNotNull() & F.forall(arr, lambda v: F.coalesce(is_finite(v), F.lit(False)))


def names_where(names: Sequence[str], conds: Sequence[Column]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    return F.filter(
        F.array(*[F.when(c, F.lit(n)) for n, c in zip(names, conds)]), lambda x: x.isNotNull()
    )


def indexed_transform(arr: Column, fn) -> Column:
    """``transform`` whose function gets the element and its 0-based index."""
    return F.transform(arr, lambda v, i: fn(v, i))


def squared_distance(a: Column, b: Column) -> Column:
    """Sum over positions of ``(a_i - b_i)^2``."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )
