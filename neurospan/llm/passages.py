"""Repeated word passages, removed by anchors at the positions of a difference cover.

A word of a document is removed if it lies in a window of ``width`` words that also starts in a
document with a smaller id. Words are what stands between white space, compared as they are.

Comparing every window of the corpus would move more data than the corpus has. A difference cover
is a set of positions modulo a period such that any two positions, moved on by the same small
step, both fall on the cover. So any two equal windows hold an equal run of words that starts at
cover positions in both documents: an anchor. Only anchors are compared first, one for about five
words. Then the windows around anchors that several documents have are compared themselves.

A task asks about an anchor or a window once for all of its documents that have it. So one that
very many documents share doesn't gather in one place. Windows are compared by 96-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from neurospan.context import read_table
from neurospan.llm.common import MULTIPLIER, map_batches, mix

WIDTH = 50

#: Perfect difference sets: every difference modulo the period occurs, most of them once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}

_NONE = np.zeros(0, np.uint64)


def word_values(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else _NONE


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    reach = 1
    while reach < size and len(values):
        step = min(reach, size - reach)
        values = mix(values[:-step] * np.uint64(MULTIPLIER) + values[step:])
        reach += step
    return values


def cover_for(width: int) -> tuple[int, tuple[int, ...]]:
    """The period and cover for windows of ``width`` words; anchors have the words left over."""
    period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * width)
    return period, COVERS[period]


def anchors(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a document's anchors."""
    period, cover = cover_for(width)
    runs = run_hashes(values, width - period + 1)
    at = np.flatnonzero(np.isin(np.arange(period), cover)[np.arange(len(runs)) % period])
    return at, runs[at]


def windows_near(values: np.ndarray, shared: np.ndarray, width: int) -> np.ndarray:
    """First words of the windows that hold an anchor whose hash is in ``shared``."""
    at, hashes = anchors(values, width)
    hit = at[np.isin(hashes, shared)]
    change = np.zeros(len(values) + 1, np.int64)
    np.add.at(change, np.maximum(hit - cover_for(width)[0] + 1, 0), 1)
    np.add.at(change, hit + 1, -1)
    return np.flatnonzero(np.cumsum(change)[: max(len(values) - width + 1, 0)])


def _asked(docs: np.ndarray, keys: np.ndarray, earlier: bool) -> Iterator[pa.RecordBatch]:
    """Rows that ask about the keys of a batch of documents, each key once, for the first document
    that has it; and for each document, the keys whose answer the batch itself gives.

    ``keys`` has one or two columns of hashes. With ``earlier``, a key counts in all documents but
    the first that have it, else in all documents if there are several.
    """
    order = np.lexsort((docs, *keys.T[::-1]))
    docs, keys = docs[order], keys[order]
    new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[: len(keys)]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(keys)))
    least = np.repeat(docs[first], sizes)
    if earlier:
        known = docs > least
    else:
        most = docs[np.append(first[1:], len(docs)) - 1] if len(first) else docs
        known = np.repeat(most, sizes) > least
    signed = keys.view(np.int64)
    more = signed[first, 1] if keys.shape[1] > 1 else np.zeros(len(first))
    yield pa.record_batch({
        "key": signed[first, 0], "more": more.astype(np.int32), "doc_id": docs[first],
        "known": pa.nulls(len(first), pa.list_(pa.int64())),
    })
    order = np.argsort(docs[known], kind="stable")
    owners, found = docs[known][order], signed[known, 0][order]
    names, starts = np.unique(owners, return_index=True)
    ends = np.append(starts, len(found)).astype(np.int32)
    yield pa.record_batch({
        "key": names, "more": np.zeros(len(names), np.int32), "doc_id": names, "known": pa.ListArray.from_arrays(ends, found),
    })


def _found_elsewhere(docs: DataFrame, keys_of: Callable[[dict], np.ndarray], earlier: bool) -> DataFrame:
    """``doc_id`` and ``found``: the keys of each document that another one has too (with
    ``earlier``, one with a smaller id). ``keys_of`` gives a document's keys from its row."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for row in zip(*(batch[c] for c in batch.schema.names)):
                own = keys_of({name: value for name, value in zip(batch.schema.names, row)})
                if len(own):
                    ids.append(np.full(len(own), row[0].as_py(), np.int64))
                    keys.append(own)
            if ids:
                yield from _asked(np.concatenate(ids), np.concatenate(keys), earlier)

    rows = docs.mapInArrow(ask, "key long, more int, doc_id long, known array<long>").withColumn("asked", F.isnull("known"))
    same = Window.partitionBy("key", "more", "asked")
    other = F.col("doc_id") != F.col("least")
    if not earlier:
        other = other | (F.col("most") != F.col("least"))
    return (
        rows.select("*", F.min("doc_id").over(same).alias("least"), F.max("doc_id").over(same).alias("most"))
        .where(~F.col("asked") | other)
        .groupBy("doc_id").agg(F.flatten(F.collect_list(F.coalesce("known", F.array("key")))).alias("found"))
    )


def remove_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Remove windows of ``width`` words that an earlier document has from ``text``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that remain, joined by
    one space. A null text has no words, and a text of fewer than ``width`` words stays whole. Rows
    with the same ``doc_id`` don't count as earlier than each other, and those without one are
    neither searched nor shortened.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")

    def values(row) -> tuple[list[bytes], np.ndarray]:
        words = (row["text"].as_py() or "").encode().split()
        return words, word_values(words) if len(words) >= width else _NONE

    def anchor_keys(row) -> np.ndarray:
        return np.unique(anchors(values(row)[1], width)[1])[:, None]

    def window_keys(row) -> np.ndarray:
        if not row["found"].is_valid:
            return _NONE[:, None]
        own = values(row)[1]
        shared = row["found"].values.to_numpy().view(np.uint64)
        near = windows_near(own, shared, width)
        both = [run_hashes(own ^ np.uint64(salt), width)[near] for salt in (0, MULTIPLIER)]
        return np.unique(np.stack(both, axis=1), axis=0)

    shared = _found_elsewhere(known, anchor_keys, earlier=False)
    removed = _found_elsewhere(known.join(shared, "doc_id", "left"), window_keys, earlier=True)

    def compute(batch: pa.RecordBatch) -> list:
        rows = []
        for text, found in zip(batch["text"], batch["found"]):
            words, own = values({"text": text})
            kept = words
            if found.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                hit = np.flatnonzero(np.isin(run_hashes(own, width), found.values.to_numpy().view(np.uint64)))
                change[hit] += 1
                change[hit + width] -= 1
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, (pa.int64(), pa.int64(), pa.string()))]

    fields = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())]
    rest = docs.where("doc_id is null").withColumn("found", F.lit(None).cast("array<long>"))
    return map_batches(known.join(removed, "doc_id", "left").unionByName(rest), ["doc_id"], fields, compute)


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has:
    ``doc_id``, ``n_words``, ``n_removed`` and the digest ``kept_sha256``."""
    left = remove_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
