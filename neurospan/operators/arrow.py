"""Conversions between Arrow list columns and NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def list_column_to_matrix(col: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Dense ``rows x width`` matrix of a list<double> column, and a validity mask.

    A row is valid when it is non-null, has ``width`` elements, and every element is
    a finite number. Invalid rows are filled with zeros in the matrix.
    """
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    out = np.zeros((n, width), dtype=np.float64)
    valid = np.zeros(n, dtype=bool)
    if n == 0:
        return out, valid
    lengths = col.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fits = lengths == width
    if not fits.any():
        return out, valid
    flat = col.filter(pa.array(fits)).flatten().cast(pa.float64()).fill_null(float("nan"))
    values = flat.to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    valid[fits] = finite
    out[fits] = np.where(finite[:, None], values, 0.0)
    return out, valid


def matrix_to_list_column(mat: np.ndarray, valid: np.ndarray | None = None) -> pa.Array:
    """list<double> column from a ``rows x width`` matrix; rows not ``valid`` become null."""
    n, width = mat.shape
    values = pa.array(np.ascontiguousarray(mat, dtype=np.float64).reshape(-1))
    mask = None if valid is None else pa.array(~valid)
    offsets = pa.array(np.arange(0, (n + 1) * width, width, dtype=np.int32)[: n + 1])
    return pa.ListArray.from_arrays(offsets, values, mask=mask)
