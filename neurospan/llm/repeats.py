"""Repeated byte strings, removed by suffix arrays.

A byte of a document is removed if it lies in a string of ``width`` bytes that also starts in a
document with a smaller id. Strings are compared exactly.

Suffix arrays are built in shards that are dealt so that equal strings always meet. Every string
of ``width`` bytes has an anchor: the smallest hash of the short strings within it. Consecutive
strings with the same anchor form a segment, and the anchor names its shard. Only segments whose
anchor occurs in several documents are sent. So shards need no merging afterwards, and their
number follows the size of the corpus.

In a shard, suffixes are ranked by their first eight bytes, and then groups that are still tied
are ranked again by the rank of what follows, which doubles the depth each time, up to ``width``.
Suffixes of equal rank at that depth have a common prefix of ``width`` bytes or more.

Exact copies of a document are settled first. A task sends a segment that it has seen in several
documents only once, so passages that very many documents share don't gather in one place.

Texts, segments and ids are compressed before they are shuffled, so all shuffles together stay
well below three times the size of the corpus as a compressed file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from neurospan.context import read_table
from neurospan.llm.common import map_batches, materialize

WIDTH = 50
_SHORT = 16
_NONE = np.zeros(0, np.int64)


def _shrunk(data: bytes) -> bytes:
    """Compressed bytes, after their length."""
    return len(data).to_bytes(4, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _restored(data: bytes | None) -> bytes:
    """What ``_shrunk`` was given; nothing for null."""
    if not data:
        return b""
    return pa.decompress(data[4:], int.from_bytes(data[:4], "little"), codec="zstd", asbytes=True)


def shrunk_numbers(values: np.ndarray) -> bytes:
    """Compressed integers. Bytes of the same weight stand together, since the high ones hardly change."""
    return _shrunk(values.astype(np.int64).reshape(-1, 1).view(np.uint8).T.tobytes())


def restored_numbers(column) -> np.ndarray:
    """The integers of all values of a column, in order."""
    parts = [np.frombuffer(_restored(v), np.uint8).reshape(8, -1).T for v in column.to_pylist()]
    return np.concatenate([np.zeros((0, 8), np.uint8), *parts]).view(np.int64).ravel()


def shrunk_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed ``text``; a null text is empty."""

    def shrink(batch: pa.RecordBatch) -> list:
        return [pa.array([_shrunk((t.as_py() or "").encode()) for t in batch["text"]], pa.binary())]

    return map_batches(docs, ["doc_id"], [StructField("text", BinaryType())], shrink)


def _packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as one number that sorts like them; the end is padded."""
    padded = np.concatenate((data, np.zeros(8 + -len(data) % 8, np.uint8)))
    out = np.empty(len(padded) - 8, np.uint64)
    for i in range(8):
        out[i::8] = padded[i : i + len(out)].view(">u8")
    return out[: len(data)]


def anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each segment of a text and the first string of each, with the number of
    strings at the end."""
    count = len(data) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    packed = _packed(data)
    short = packed[: len(data) - _SHORT + 1] * np.uint64(0x9E3779B97F4A7C15)
    for at in range(8, _SHORT, 8):
        short = ((short ^ (short >> np.uint64(29))) + packed[at : at + len(short)]) * np.uint64(0x94D049BB133111EB)
    short = short * np.uint64(0xBF58476D1CE4E5B9)
    least = short ^ (short >> np.uint64(32))
    span, reach = width - _SHORT + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return least[starts], np.append(starts, count)


def ranked_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """The rank of the suffix at each position, ordered by its first ``depth`` bytes; equal for
    equal prefixes. Positions within ``depth`` of the end are ranked by padded bytes."""
    n = len(data)
    rank = np.empty(n, np.int64)
    packed = _packed(data)
    order = np.argsort(packed)
    sorted_ = packed[order]
    new = np.concatenate(([True], sorted_[1:] != sorted_[:-1]))
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, n))
    rank[order] = np.repeat(first, sizes)
    tied = order[np.repeat(sizes > 1, sizes)]
    known = 8
    while known < depth and len(tied):
        step = min(known, depth - known)
        both = (rank[tied] << 32) | rank[np.minimum(tied + step, n - 1)]
        place = np.argsort(both)
        tied, both = tied[place], both[place]
        old = both >> 32
        group = np.concatenate(([True], old[1:] != old[:-1]))
        new = np.concatenate(([True], both[1:] != both[:-1]))
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(tied)))
        group_first = np.maximum.accumulate(np.where(group, np.arange(len(tied)), 0))
        rank[tied] = old + np.repeat(first, sizes) - group_first
        tied = tied[np.repeat(sizes > 1, sizes)]
        known += step
    return rank


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def _joined(column, kind=np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _low(hashes: np.ndarray) -> np.ndarray:
    """Half of each anchor's bits. The other half names the part in which it is looked up, so
    both halves tell anchors apart there; and a wrong match only means one more comparison."""
    return hashes.astype(np.uint32)


def _dealt(parts: np.ndarray, docs: np.ndarray, hashes: np.ndarray) -> dict[int, tuple[bytes, bytes]]:
    """The documents of each part in order, compressed, and their hashes."""
    order = np.lexsort((docs, parts))
    parts, docs, hashes = parts[order].astype(np.int64), docs[order], hashes[order]
    found, first = np.unique(parts, return_index=True)
    ends = np.append(first[1:], len(parts))
    return {int(p): (shrunk_numbers(docs[a:b]), hashes[a:b].tobytes()) for p, a, b in zip(found, first, ends)}


def _by_document(docs: np.ndarray, *values: np.ndarray) -> pa.Table:
    """A row for each document with its values, packed."""
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1]))) if len(docs) else _NONE
    ends = np.append(first[1:], len(docs)) if len(docs) else _NONE
    packed = [[v[a:b].tobytes() for a, b in zip(first, ends)] for v in (v[order] for v in values)]
    names = ["doc_id", *(f"v{i}" for i in range(len(values)))]
    return pa.table([pa.array(docs[first]), *(pa.array(p, pa.binary()) for p in packed)], names=names)


def asked_anchors(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """The anchors of compressed texts, dealt to the parts that know who else has them.

    Within a batch of documents, each anchor is asked about once. If several documents of the
    batch have it, the answer is known, and only passes through.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = np.unique(anchors(np.frombuffer(_restored(text.as_py()), np.uint8), width)[0])
                found.append(own)
                ids.append(np.full(len(own), doc, np.int64))
            if not ids:
                continue
            docs_, hashes = np.concatenate(ids), np.concatenate(found)
            order = np.argsort(hashes, kind="stable")
            docs_, hashes = docs_[order], hashes[order]
            first = np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(hashes)]
            several = ~first | np.append(~first[1:], False)[: len(hashes)]
            low = _low(hashes)
            asked = _dealt((hashes[first] >> np.uint64(32)) % np.uint64(parts), docs_[first], low[first])
            known = _dealt(docs_[several] % parts, docs_[several], low[several])
            none = (b"", b"")
            rows = [(p, *asked.get(p, none), *known.get(p, none)) for p in sorted(asked.keys() | known.keys())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, [pa.int64()] + [pa.binary()] * 4)],
                ["part", "asked_docs", "asked", "known_docs", "known"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        ask, "part long, asked_docs binary, asked binary, known_docs binary, known binary"
    )


def shared_anchors(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """``doc_id`` and ``anchor``, the low half of an anchor of the document that other documents have too."""

    def answer(table: pa.Table) -> pa.Table:
        docs_, hashes = restored_numbers(table["asked_docs"]), _joined(table["asked"], np.uint32)
        order = np.argsort(hashes, kind="stable")
        docs_, hashes = docs_[order], hashes[order]
        same = hashes[1:] == hashes[:-1]
        several = np.append(same, False)[: len(hashes)] | np.concatenate(([False], same))[: len(hashes)]
        owners = np.concatenate((docs_[several], restored_numbers(table["known_docs"])))
        found = np.concatenate((hashes[several], _joined(table["known"], np.uint32)))
        return pa.table({"doc_id": owners, "anchor": found.view(np.int32)})

    return asked_anchors(docs, width, parts).groupBy("part").applyInArrow(answer, "doc_id long, anchor int")


def _restored_places(column) -> np.ndarray:
    """Rows of three numbers, which were compressed column by column."""
    return np.concatenate([restored_numbers(column[i : i + 1]).reshape(3, -1).T for i in range(len(column))])


def _first_pieces(places: np.ndarray, data: bytes) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Segments without those that an earlier document has as a whole, which need no ranking.

    ``places`` has document, start and size of each segment in ``data``. Returns the places and
    bytes of the others, and document, start and end of those left out.
    """
    ends = np.cumsum(places[:, 2])
    owner: dict[bytes, int] = {}
    kept, pieces, again = [], [], []
    for i in np.argsort(places[:, 0], kind="stable").tolist():
        doc, start, size = places[i].tolist()
        piece = data[ends[i] - size : ends[i]]
        if owner.setdefault(piece, doc) < doc:
            again.append((doc, start, start + size))
        else:
            kept.append(i)
            pieces.append(piece)
    return places[kept], pieces, np.array(again, np.int64).reshape(-1, 3)


def repeated_strings(docs: DataFrame, width: int, parts: int) -> DataFrame:
    """Removed stretches of documents: ``doc_id``, ``v0`` and ``v1`` (packed starts and ends).

    ``docs`` has ``doc_id``, the compressed ``text`` and ``shared``, the anchors to look at.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[bytes] = set()
            sent: dict[int, list] = {}
            gone: dict[int, list] = {}
            ids = batch["doc_id"].to_pylist()
            for row in sorted(range(len(ids)), key=ids.__getitem__):
                raw = _restored(batch["text"][row].as_py())
                hashes, starts = anchors(np.frombuffer(raw, np.uint8), width)
                known = np.unique(batch["shared"][row].values.to_numpy().view(np.uint32))
                low = _low(hashes)
                at = np.minimum(np.searchsorted(known, low), len(known) - 1)
                new: set[bytes] = set()
                for i in np.flatnonzero(known[at] == low):
                    start, end = int(starts[i]), int(starts[i + 1]) + width - 1
                    piece = raw[start:end]
                    if piece in seen:
                        gone.setdefault(ids[row] % parts, []).append((ids[row], start, end))
                    else:
                        new.add(piece)
                        sent.setdefault(int(hashes[i] % np.uint64(parts)), []).append((ids[row], start, piece))
                seen |= new
            rows = []
            for part in sorted(sent.keys() | gone.keys()):
                pieces, done = sent.get(part, []), gone.get(part, [])
                rows.append((
                    part, shrunk_numbers(np.array([(d, s, len(p)) for d, s, p in pieces], np.int64).reshape(-1, 3).T),
                    _shrunk(b"".join(p for _, _, p in pieces)),
                    shrunk_numbers(np.array(done, np.int64).reshape(-1, 3).T),
                ))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] + [pa.binary()] * 3)],
                    ["part", "places", "bytes", "gone"],
                )

    def compare(table: pa.Table) -> pa.Table:
        places, gone = _restored_places(table["places"]), _restored_places(table["gone"])
        places, pieces, again = _first_pieces(places, b"".join(map(_restored, table["bytes"].to_pylist())))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        docs_, starts, ends = np.concatenate((gone, again)).T
        if len(data):
            sizes = places[:, 2]
            counts = sizes - width + 1  # strings in each segment
            offsets = np.cumsum(sizes) - sizes
            segment = np.repeat(np.arange(len(places)), counts)
            within = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
            rank = ranked_suffixes(data, width)[offsets[segment] + within]
            owner = places[segment, 0]
            least = np.full(len(data), np.iinfo(np.int64).max)
            np.minimum.at(least, rank, owner)
            removed = np.flatnonzero(least[rank] < owner)
            text, at = owner[removed], places[segment[removed], 1] + within[removed]
            cuts = np.concatenate(([True], (segment[removed][1:] != segment[removed][:-1]) | (at[1:] != at[:-1] + 1)))[: len(removed)]
            first = np.flatnonzero(cuts)
            last = np.append(first[1:], len(removed))[: len(first)] - 1
            docs_ = np.concatenate((docs_, text[first]))
            starts = np.concatenate((starts, at[first]))
            ends = np.concatenate((ends, at[last] + width))
        return _by_document(docs_, starts, ends)

    cuts = docs.mapInArrow(cut, "part long, places binary, bytes binary, gone binary")
    return cuts.groupBy("part").applyInArrow(compare, "doc_id long, v0 binary, v1 binary")


def remove_repeats(docs: DataFrame, width: int = WIDTH, part_bytes: int = 4_000_000) -> DataFrame:
    """Remove repeated strings of ``width`` UTF-8 bytes from ``text``, keeping those of the
    document with the smallest ``doc_id``.

    Returns ``doc_id`` (unique and not null in ``docs``), ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches) and ``kept``, the bytes that remain. A null text is empty;
    texts shorter than ``width`` stay whole.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    texts = materialize(docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("same"), F.octet_length("text").alias("size")))
    total = texts.agg(F.sum("size")).first()[0] or 0
    parts = -(-total // part_bytes) or 1
    firsts = texts.groupBy("same", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = texts.where(F.col("size") >= width).join(firsts, ["same", "size"]).where("doc_id > first").select("doc_id").distinct()
    # with the condition stated, all three joins by doc_id read the same rows, which Spark shuffles only once
    docs = shrunk_texts(docs).where("doc_id is not null")
    # a copy has the strings of its first one, so only first ones are compared with others
    shared = shared_anchors(docs.join(copies, "doc_id", "left_anti"), width, parts)
    looked_at = docs.join(shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")), "doc_id")
    removed = (
        repeated_strings(looked_at, width, parts).groupBy("doc_id")
        .agg(F.collect_list("v0").alias("starts"), F.collect_list("v1").alias("ends"), F.lit(False).alias("whole"))
        .unionByName(copies.select("doc_id", F.lit(None).cast("array<binary>").alias("starts"),
                                   F.lit(None).cast("array<binary>").alias("ends"), F.lit(True).alias("whole")))
    )

    def compute(batch):
        rows = []
        for text, starts, ends, whole in zip(*(batch[c] for c in ("text", "starts", "ends", "whole"))):
            raw = _restored(text.as_py())
            if whole.as_py():
                rows.append((len(raw), len(raw), 1, b""))
            elif starts.as_py() is None:
                rows.append((len(raw), 0, 0, raw))
            else:
                change = np.zeros(len(raw) + 1, np.int64)
                np.add.at(change, np.frombuffer(b"".join(starts.as_py()), np.int64), 1)
                np.add.at(change, np.frombuffer(b"".join(ends.as_py()), np.int64), -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((len(raw), int(gone.sum()), len(_runs(gone)[0]), kept))
        return [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, [pa.int64()] * 3 + [pa.binary()])]

    fields = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())]
    return map_batches(docs.join(removed, "doc_id", "left"), ["doc_id"], fields, compute)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the digest ``kept_sha256``."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
