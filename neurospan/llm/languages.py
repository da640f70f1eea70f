"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent character n-grams (one to three characters,
word boundaries included) in rank order. A document's own most frequent n-grams are compared
with every profile: each contributes the distance between its two ranks, or the full profile
length when the profile lacks it. The language with the smallest sum wins.

Profiles are learned from every labelled row, and every text is ranked whole.

The closest language need not be the right one: a text may be in none of them. Scores of the
labelled texts tell how close a text of that language and length has to be.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from neurospan.context import read_table
from neurospan.llm.common import keeping_columns, map_batches

UNDETERMINED = "und"
_BOUNDARY = 1
#: A text may score this many standard deviations below the labelled texts of its language; the
#: deviation counts as ``LEAST_DEVIATION`` at least, as a few texts can't show how much they vary.
DEVIATIONS, LEAST_DEVIATION = 6, 0.03
#: N-grams of texts that a task holds before it adds up their counts.
HELD_NGRAMS = 1 << 20
_letters: list[np.ndarray] = []


class Profiles(NamedTuple):
    """``ranks[i, j]``: rank of n-gram ``grams[i]`` in language ``languages[j]``; ``size``
    where that profile lacks it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(
            np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), dtype=bool)
        )
    return _letters[0]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as 21 bits for each character, and their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    points = np.where(_is_letter()[points], points, _BOUNDARY).astype(np.int64)
    padded = np.concatenate(([_BOUNDARY], points, [_BOUNDARY]))
    gap = padded == _BOUNDARY
    padded = padded[~(gap & np.concatenate(([False], gap[:-1])))]
    if len(padded) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    pairs = (padded[:-1] << 21) | padded[1:]
    triples = (pairs[:-1] << 21) | padded[2:]
    return np.unique(
        np.concatenate((padded[padded != _BOUNDARY], pairs, triples)), return_counts=True
    )


def ranked_ngrams(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams of a text, ties by code."""
    grams, counts = ngram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _labelled_texts(docs: DataFrame, max_languages: int) -> DataFrame | None:
    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    languages = rows.select("lang").distinct().limit(max_languages + 1).count()
    if languages > max_languages:
        raise ValueError(f"more than {max_languages} language labels")
    return rows if languages else None


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of several texts and their counts over all of them."""
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)


def fit_profiles(
    labelled: DataFrame,
    size: int = 300,
    max_languages: int = 2000,
) -> Profiles:
    """Learn profiles from the columns ``text`` and ``lang`` of all rows; those without a language
    or text are left out.

    More than ``max_languages`` labels raise an error, as such a column can't hold
    languages. Without labelled rows the result has no languages.
    """
    texts = _labelled_texts(labelled, max_languages)
    if texts is None:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64), size)

    def count(batches):
        for batch in batches:
            found, held = defaultdict(list), 0
            for row, (lang, text) in enumerate(zip(batch["lang"].to_pylist(), batch["text"]), 1):
                found[lang].append(ngram_counts(text.as_py()))
                held += len(found[lang][-1][0])
                if held < HELD_NGRAMS and row < len(batch):
                    continue
                for name, (grams, counts) in zip(found, map(_summed, found.values())):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                        ["lang", "gram", "n"],
                    )
                found, held = defaultdict(list), 0

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        texts.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .where(F.col("rank") < size)
        .select("lang", "gram", "rank")
        .toPandas()
    )
    languages = sorted(set(top["lang"]))
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), size, dtype=np.int64)
    at = np.searchsorted(grams, top["gram"].to_numpy(np.int64))
    ranks[at, np.searchsorted(languages, top["lang"].to_numpy(str))] = top["rank"]
    return Profiles(languages, grams, ranks, size)


def closest_language(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The language of a text and a score: 1 for equal ranks, 0 for no common n-gram.

    A text that is null or has no letter is ``und`` with score 0, as is every text when no
    language was learned. Equal distances go to the first language by name.
    """
    own = ranked_ngrams(text, profiles.size)
    if not len(own) or not profiles.languages:
        return UNDETERMINED, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, own), len(profiles.grams) - 1)
    known = profiles.grams[at] == own
    ranks = np.where(known[:, None], profiles.ranks[at], profiles.size)
    apart = np.where(
        ranks == profiles.size, profiles.size, np.abs(ranks - np.arange(len(own))[:, None])
    ).sum(axis=0)
    best = int(np.argmin(apart))
    return profiles.languages[best], 1.0 - float(apart[best]) / (profiles.size * len(own))


def identify(
    docs: DataFrame, profiles: Profiles, kept: list[str], names: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """Columns ``kept`` of ``docs`` with the language and score of the column ``text``, under
    ``names``."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def compute(batch):
        found = [closest_language(t.as_py(), shared.value) for t in batch["text"]]
        return [
            pa.array([x[0] for x in found], pa.string()),
            pa.array([x[1] for x in found], pa.float64()),
        ]

    fields = [StructField(names[0], StringType()), StructField(names[1], DoubleType())]
    columns = list(dict.fromkeys([*kept, "text"]))
    return map_batches(docs.select(*columns), kept, fields, compute)


def _length_class(text: str) -> int:
    """The number of letters in a text, as its power of two."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return int(_is_letter()[points].sum()).bit_length()


def fit_limits(labelled: DataFrame, profiles: Profiles, max_languages: int = 2000) -> dict[tuple[str, int], float]:
    """The least score of a text in each language, by language and length class, from all labelled texts.

    Short texts score differently from long ones, so the beginnings of each labelled text count
    too. Texts that are closer to another language than to their label are left out.
    """
    texts = _labelled_texts(labelled, max_languages)
    if texts is None:
        return {}
    shared = labelled.sparkSession.sparkContext.broadcast(profiles)

    def score(batches):
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                ends = [4 << i for i in range(len(text).bit_length()) if 4 << i < len(text)]
                for part in (text, *[text[:end] for end in ends]):
                    closest, closeness = closest_language(part, shared.value)
                    if closest == lang:
                        rows.append((lang, _length_class(part), closeness))
            columns = list(zip(*rows)) or [(), (), ()]
            types = (pa.string(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "length", "score"])

    deviation = F.greatest(F.stddev_pop("score"), F.lit(LEAST_DEVIATION))
    limits = (
        texts.mapInArrow(score, "lang string, length int, score double")
        .groupBy("lang", "length").agg((F.avg("score") - DEVIATIONS * deviation).alias("least"))
    )
    return {(r["lang"], r["length"]): r["least"] for r in limits.collect()}


def is_known(text: str | None, profiles: Profiles, limits: dict[tuple[str, int], float]) -> bool:
    """Whether a text is as close to its closest language as texts of that language are. Lengths
    that no labelled text has take the limit of the next shorter one."""
    language, closeness = closest_language(text, profiles)
    if closeness <= 0:
        return False
    lengths = range(_length_class(text), 0, -1)
    return closeness >= next((limits[language, n] for n in lengths if (language, n) in limits), 0.0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled rows.

    Rows whose ``crc32(doc_id) mod 4`` is 2 are held out of learning. Returns ``doc_id``,
    ``held_out``, ``lang_pred``, ``score``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    profiles = fit_profiles(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), profiles, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


@keeping_columns("doc_id", "text", "lang")
def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents written in one of the languages that the corpus itself labels.

    Rejects texts that are null, have no letter, or are further from their closest language
    than its labelled texts (:func:`fit_limits`). All columns stay as they are; when no row has a
    language label, only texts without letters are rejected.
    """
    profiles = fit_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast((profiles, fit_limits(docs, profiles)))

    def compute(batch):
        return [pa.array([is_known(t.as_py(), *shared.value) for t in batch["text"]], pa.bool_())]

    found = map_batches(docs, docs.columns, [StructField("_known", BooleanType())], compute)
    return found.where("_known").select(*docs.columns)
