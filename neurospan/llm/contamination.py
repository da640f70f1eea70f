"""Benchmark passages in training documents, found by spaced seeds.

A mask looks at some positions of a run of words and ignores the others, so a passage in which
single words were replaced still agrees with its original under some mask. All masked runs of
the benchmark are hashed and looked up at every position of every document. Around each hit,
the two texts are compared word by word along the same alignment: a document holds a passage if
at least ``share`` of the words agree in a stretch of ``stretch`` words (or in the whole item,
if that is shorter). Such short items are also looked up by their shortest run of words that stays
whole wherever the permitted replacements fall, so none of them is missed.

The benchmark is read in blocks of bounded size, each sent to all tasks; a larger benchmark
takes more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from neurospan.context import read_table
from neurospan.llm.common import MULTIPLIER, keeping_columns, map_batches, mix, word_hashes

#: Positions that count (1) and that may differ (0).
MASKS = ("11101001011", "1101100110011", "111001110001", "111111")
_FILTER_BITS = 22


class Seeds(NamedTuple):
    """Masked runs of a mask, by hash, with the item and position of each, and a table that
    tells by the lowest bits of a hash whether it can be among them."""

    mask: str
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    maybe: np.ndarray


class Index(NamedTuple):
    ids: list[int]
    words: list[np.ndarray]
    seeds: list[Seeds]
    stretch: int
    share: float


def masked_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the masked run at every position that has a whole one."""
    n = len(words) - len(mask) + 1
    total = np.zeros(max(0, n), dtype=np.uint64)
    if n > 0:
        for i, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(MULTIPLIER) + words[i : i + n]
    return mix(total)


def whole_run(n_words: int, share: float) -> int:
    """Of ``n_words`` words, how many in a row agree at least if ``share`` of all of them do."""
    return n_words // (n_words - ceil(share * n_words - 1e-9) + 1)


def build_index(items: list[tuple[int, np.ndarray]], stretch: int, share: float) -> Index:
    words = [w for _, w in items]
    masks = dict.fromkeys(MASKS, range(len(words)))
    for i, own in enumerate(words):
        if len(own) < stretch:
            masks.setdefault("1" * whole_run(len(own), share), []).append(i)
    seeds = []
    for mask, members in masks.items():
        hashes = [masked_hashes(words[i], mask) for i in members]
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        of = np.repeat(np.array(members, np.int64), [len(h) for h in hashes])
        at = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else of
        maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        maybe[(every & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)] = True
        seeds.append(Seeds(mask, every[order], of[order], at[order], maybe))
    return Index([i for i, _ in items], words, seeds, stretch, share)


def _alignments(words: np.ndarray, index: Index) -> np.ndarray:
    """Distinct (item, shift) pairs for which some masked run agrees."""
    found = []
    for seeds in index.seeds:
        hashes = masked_hashes(words, seeds.mask)
        hits = np.flatnonzero(seeds.maybe[(hashes & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)])
        if len(hits):
            first = np.searchsorted(seeds.hashes, hashes[hits])
            counts = np.searchsorted(seeds.hashes, hashes[hits], side="right") - first
            hits, first, counts = hits[counts > 0], first[counts > 0], counts[counts > 0]
            if len(hits):
                each = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                found.append(np.stack((seeds.items[each], np.repeat(hits, counts) - seeds.places[each]), axis=1))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)


def overlaps(text: str | None, index: Index) -> Iterator[tuple[int, int, int, float]]:
    """For each benchmark item found in a text: item id, first word and number of words of the
    longest stretch that agrees, and the share of equal words in it."""
    words = word_hashes(text)
    best: dict[int, tuple[int, int, float]] = {}
    for item, shift in _alignments(words, index):
        own = index.words[item]
        low, high = max(0, -shift), min(len(own), len(words) - shift)
        need = min(index.stretch, len(own))
        if high - low < need:
            continue
        same = own[low:high] == words[low + shift : high + shift]
        sums = np.concatenate(([0], np.cumsum(same)))
        good = np.flatnonzero(sums[need:] - sums[:-need] >= index.share * need)
        if len(good):
            start, end = int(good[0]), int(good[-1]) + need
            found = (int(low + shift + start), end - start, float(same[start:end].mean()))
            if item not in best or found[1] > best[item][1]:
                best[item] = found
    for item, found in sorted(best.items()):
        yield index.ids[item], *found


def indexes(benchmark: DataFrame, stretch: int, share: float, block_words: int) -> Iterator[Index]:
    """Indexes over blocks of about ``block_words`` words of ``item_id`` and ``text``."""

    def hashed(batch):
        return [pa.array([word_hashes(t.as_py()).view(np.int64) for t in batch["text"]], pa.list_(pa.int64()))]

    items = map_batches(
        benchmark.select("item_id", "text").where("item_id is not null"), ["item_id"],
        [StructField("words", ArrayType(LongType()))], hashed,
    ).where(F.size("words") > 0)
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // block_words)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = [(r["item_id"], np.array(r["words"], np.int64).view(np.uint64)) for r in part.collect()]
        yield build_index(sorted(rows, key=lambda r: r[0]), stretch, share)


_FOUND = ArrayType(StructType([
    StructField("item_id", LongType()), StructField("first_word", LongType()),
    StructField("n_words", LongType()), StructField("equal", DoubleType()),
]))


def _with_overlaps(docs: DataFrame, index: Index, kept: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("equal", pa.float64())]))

    def compute(batch):
        names = [f.name for f in kind.value_type]
        return [pa.array([[dict(zip(names, x)) for x in overlaps(t.as_py(), shared.value)] for t in batch["text"]], kind)]

    return map_batches(docs, kept, [StructField("_leaks", _FOUND)], compute)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, stretch: int = 13, share: float = 0.8, block_words: int = 2_000_000
) -> DataFrame:
    """Benchmark items in documents: ``doc_id``, ``item_id``, ``first_word``, ``n_words`` (of
    the stretch in the document) and ``equal`` (share of equal words). One row for each pair;
    clean documents give none, nor do null and empty texts or items."""
    result = None
    for index in indexes(benchmark, stretch, share, block_words):
        found = _with_overlaps(docs.select("doc_id", "text"), index, ["doc_id"])
        found = found.select("doc_id", F.inline("_leaks"))
        result = found if result is None else result.unionByName(found)
    if result is None:
        return docs.select("doc_id").where(F.lit(False)).select("doc_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _FOUND.elementType])
    return result


@keeping_columns("text")
def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; columns stay as they are."""
    columns = docs.columns
    for index in indexes(benchmark, 13, 0.8, 2_000_000):
        docs = _with_overlaps(docs, index, columns).where(F.size("_leaks") == 0).select(*columns)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark, with the items they hold."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
