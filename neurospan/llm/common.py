"""Helpers shared by the corpus operators: written intermediate tables, Arrow maps over
texts, and word hashes computed over whole batches of text at once."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from neurospan.context import checkpoint_dir

#: Texts are hashed in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)
_WORD_BYTES = np.zeros(256, dtype=bool)
_WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
_powers: dict[int, np.ndarray] = {}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage and computes the rows once; the files are in shared storage, so a
    lost executor costs nothing.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 50_000) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has at most ``max_rows``."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def keeping_columns(*used: str):
    """Decorate a function of a table that returns its columns, so that all but ``used`` may have any
    name: inside, they have names that the function's own columns can't clash with."""

    def decorate(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(work)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            aside = {c: f"kept column {i}" for i, c in enumerate(docs.columns) if c not in used}
            done = work(docs.withColumnsRenamed(aside), *args, **options)
            return done.withColumnsRenamed({new: old for old, new in aside.items()})

        return run

    return decorate


def extended(schema: StructType, fields: list[StructField]) -> StructType:
    """``schema`` with ``fields`` appended; columns of the same name are replaced."""
    new = {f.name.lower() for f in fields}
    return StructType([f for f in schema.fields if f.name.lower() not in new] + fields)


def map_batches(
    df: DataFrame,
    kept: list[str],
    fields: list[StructField],
    compute: Callable[[pa.RecordBatch], list],
) -> DataFrame:
    """Append the columns ``fields`` that ``compute`` gives for each Arrow batch to the
    columns ``kept`` of ``df``; other columns are dropped."""
    schema = extended(StructType([df.schema[c] for c in kept]), fields)
    names = schema.fieldNames()
    carried = names[: len(names) - len(fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in carried] + columns, names
            )

    return df.mapInArrow(run, schema)


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on every bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _slice_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in a byte array, in order."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = _WORD_BYTES[data]
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order.

    Words are runs of letters and digits, compared without case; every character outside
    ASCII counts as a letter. Null has no words.
    """
    if not text:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    if len(data) <= SLICE_BYTES:
        return _slice_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        if end < len(data):  # cut between words; a word longer than a slice is cut within
            gaps = np.flatnonzero(~_WORD_BYTES[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        parts.append(_slice_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` consecutive words, in order; a text with fewer words
    is one run, a text without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + words[i : len(words) - size + 1 + i]
    return mix(total)
