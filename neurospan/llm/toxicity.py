"""Toxicity by a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target (someone spoken to or about), negation, reported
speech, or other. A chain of small transducers rewrites each clause. The first ones mark what
stands in the scope of a negation or of reported speech; the last one weighs insults and
threats, more if they have a target, less if they are negated or reported. So a clause counts
by what it says, not by single words.

The insults are a short general list plus word stems that are far more frequent in texts
labelled toxic. Stems and the final calibration are learned from a bounded sample of labels.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from neurospan.context import read_table
from neurospan.llm.common import map_batches

INSULT, THREAT, TARGET, NEGATION, REPORTED, OTHER = "I", "T", "Y", "N", "R", "."

#: Word lists in English, French, German and Spanish.
INSULTS = set(
    "idiot idiots moron morons stupid scum trash loser losers clown clowns pathetic worthless disgusting dumb "
    "imbecile vermin filth connard crétin abruti minable trottel dummkopf abschaum widerlich estúpido imbécil basura escoria".split()
)
THREATS = set("kill hurt destroy strangle stab shoot tuer frapper détruire töten umbringen schlagen matar golpear destruir".split())
TARGETS = set("you your he she they him them toi vous tu dich euch ihr usted ustedes vosotros".split())
NEGATIONS = set("not never isn aren don doesn jamais nicht kein keine niemals nunca jamás".split())
REPORTS = set("said says wrote writes quoted claimed called dit écrit sagte schrieb dijo escribió".split())

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;:\n]+(?=\s|$)")
#: How many words a negation reaches.
NEGATION_REACH = 3


class Transducer:
    """Arcs ``(state, symbol) -> (next state, output symbol, weight)``. A symbol without an
    arc of its own takes the arc of ``OTHER``, and passes through if that has no output."""

    def __init__(self, arcs: dict):
        self.arcs = arcs

    def step(self, state, symbol):
        after, out, weight = self.arcs.get((state, symbol)) or self.arcs[state, OTHER]
        return after, symbol if out is None else out, weight


class Composed:
    """Two transducers in a row: the output of the first is the input of the second; weights
    add up."""

    def __init__(self, first, second):
        self.first, self.second = first, second

    def step(self, state, symbol):
        a, b = state or (0, 0)
        a, symbol, weight = self.first.step(a, symbol)
        b, symbol, more = self.second.step(b, symbol)
        return (a, b), symbol, weight + more


def _grammar() -> Composed:
    negation = {(0, OTHER): (0, None, 0.0)}
    for left in range(NEGATION_REACH + 1):
        negation[left, OTHER] = (max(0, left - 1), None, 0.0)
        negation[left, NEGATION] = (NEGATION_REACH, NEGATION, 0.0)
        if left:
            for symbol in (INSULT, THREAT):
                negation[left, symbol] = (left - 1, f"not {symbol}", 0.0)
    reported = {(0, OTHER): (0, None, 0.0), (1, OTHER): (1, None, 0.0)}
    reported |= {(s, REPORTED): (1, REPORTED, 0.0) for s in (0, 1)}
    reported |= {(1, x): (1, f"told {x}", 0.0) for x in (INSULT, THREAT)}
    # States: whether a target was named; a target after an insult adds what it adds before.
    weights = {(s, OTHER): (s, None, 0.0) for s in (0, 1, 2)}
    weights |= {(0, TARGET): (1, None, 0.0), (2, TARGET): (1, None, 0.25)}
    for said, plain, aimed in ((INSULT, 1.0, 1.25), (THREAT, 0.3, 1.5)):
        weights |= {(0, said): (2, said, plain), (2, said): (2, said, plain), (1, said): (1, said, aimed)}
        for prefix in ("not ", "told ", "told not "):
            weights |= {(s, prefix + said): (s, said, 0.5 if prefix != "told not " else 0.2) for s in (0, 1, 2)}
    return Composed(Composed(Transducer(negation), Transducer(reported)), Transducer(weights))


GRAMMAR = _grammar()
#: The composed grammar has few states, so each of its arcs is composed once.
_step = cache(GRAMMAR.step)


class Model(NamedTuple):
    """``stems``: weight of each learned word beginning; ``logit``: calibration of the
    features of a text."""

    stems: dict[str, float]
    logit: np.ndarray


class WordClasses(dict):
    """The symbol and weight of lower-case words, for learned stems, worked out once a word."""

    def __init__(self, stems: dict[str, float], max_words: int = 500_000):
        super().__init__()
        self.stems, self.max_words = stems, max_words
        self.lengths = sorted({len(s) for s in stems}, reverse=True)
        self.beginnings = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for beginning in INSULTS | THREATS | stems.keys():
            self.beginnings.add_word(beginning)
        self.beginnings.make_automaton()

    def may_be_hostile(self, lower: str) -> bool:
        """Whether a word of the text begins like an insult or a threat. Most texts have none,
        so this one search spares looking up their words."""
        return any(
            end < length or not _WORD.match(lower[end - length]) for end, length in self.beginnings.iter(lower)
        )

    def __missing__(self, word: str) -> tuple[str, float]:
        if len(self) >= self.max_words:
            self.clear()
        self[word] = found = self._classify(word)
        return found

    def _classify(self, word: str) -> tuple[str, float]:
        if word in INSULTS:
            return INSULT, max(3.0, self.stems.get(word, 0.0))
        for n in self.lengths:
            if n <= len(word) and (weight := self.stems.get(word[:n])):
                return INSULT, weight
        for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORTED, REPORTS)):
            if word in words:
                return symbol, 3.0
        return OTHER, 0.0


def clause_score(words: list[str], classes: WordClasses) -> float:
    """The grammar's weight of one clause, each arc's times that of its word."""
    state, total = None, 0.0
    for symbol, weight in map(classes.__getitem__, words):
        state, _, arc = _step(state, symbol)
        if arc:
            total += arc * max(weight, 1.0)
    return total


def features(text: str | None, classes: WordClasses) -> tuple[float, float, float, float]:
    """Constant, largest clause score, sum over clauses, and sum for the length of the text.

    A clause without insults and threats scores nothing, so the grammar reads only the others.
    """
    lower = (text or "").lower()
    if not classes.may_be_hostile(lower):
        return 1.0, 0.0, 0.0, 0.0
    words = _WORD.findall(lower)
    hostile = {w for w in set(words) if classes[w][0] in (INSULT, THREAT)}
    if not hostile:
        return 1.0, 0.0, 0.0, 0.0
    clauses = map(_WORD.findall, _CLAUSE_END.split(lower))
    scores = [clause_score(c, classes) for c in clauses if not hostile.isdisjoint(c)]
    total = sum(scores)
    return 1.0, float(np.log1p(max(scores))), float(np.log1p(total)), total / (len(words) + 10.0) ** 0.5


def _fit_logit(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a little shrinkage."""
    weights = np.zeros(rows.shape[1])
    shrink = np.diag([1e-3] + [0.3] * (rows.shape[1] - 1))
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + shrink @ weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + shrink
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def fit(labelled: DataFrame, max_documents: int = 8_000, least_documents: int = 4) -> Model:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1; null is left out).

    At most about ``max_documents`` rows are used, picked by a hash of ``doc_id``. Two thirds
    give the stems: beginnings of 4 to 9 letters, of words that toxic texts use
    ``least_documents`` times or more (once a text) and far more often than others. The rest
    calibrates the score. Without labels the general word lists alone decide.
    """
    rows = labelled.where("toxic is not null")
    share = min(1.0, max_documents / max(1, rows.count()))
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("toxicity")), F.lit(1_000_003)) / 1_000_003
    sample = rows.where(draw < share).select(
        "text", F.col("toxic").cast("int").alias("toxic"), (draw < share * 2 / 3).alias("learn")
    )
    learned = sample.where("learn")  # before texts are read, so that a join doesn't shuffle the others

    def count(batches):
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*(batch[c].to_pylist() for c in ("text", "toxic"))):
                found[int(toxic > 0)].update({*_WORD.findall((text or "").lower())})
        for toxic, words in found.items():
            stems = Counter()
            for word, n in words.items():
                for end in range(4, min(len(word), 9) + 1):
                    stems[word[:end]] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(stems), pa.string()), pa.array([toxic] * len(stems), pa.int32()),
                 pa.array(list(stems.values()), pa.int64())], ["stem", "toxic", "n"],
            )

    counts = learned.select("text", "toxic").mapInArrow(count, "stem string, toxic int, n long").groupBy("stem").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    )
    toxic = F.col("toxic") > 0
    all_docs = learned.agg(F.count_if(toxic).alias("bad"), F.count_if(~toxic).alias("good")).first()
    stems: dict[str, float] = {}
    if all_docs["bad"] and all_docs["good"]:
        lift = F.log((F.col("bad") + 0.1) / all_docs["bad"]) - F.log((F.col("good") + 0.5) / all_docs["good"])
        kept = (
            counts.where(F.col("bad") >= least_documents).select("stem", "bad", lift.alias("lift"))
            .where("lift > 2.3").collect()
        )
        stems = {r["stem"]: float(r["lift"]) for r in kept}
    classify_with = sample.sparkSession.sparkContext.broadcast(Model(stems, np.zeros(4)))

    def describe(batch):
        classes = _classes(classify_with)
        rows = np.array([features(t.as_py(), classes) for t in batch["text"]]).reshape(-1, 4)
        return [pa.array(rows[:, i]) for i in range(4)]

    fields = [StructField(f"f{i}", DoubleType()) for i in range(4)]
    rest = map_batches(sample.where("not learn"), ["toxic"], fields, describe).collect()
    known = np.array([[*r] for r in rest], dtype=float).reshape(-1, 5)
    if len(set(known[:, 0])) < 2:
        return Model(stems, np.array([-3.0, 2.5, 1.0, 0.0]))
    return Model(stems, _fit_logit(known[:, 1:], known[:, 0] > 0))


def score(docs: DataFrame, model: Model, kept: list[str]) -> DataFrame:
    """Columns ``kept`` of ``docs`` with ``score``, the chance that ``text`` is toxic. Null and
    empty texts get that of a text without insults."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch):
        classes = _classes(shared)
        rows = np.array([features(t.as_py(), classes) for t in batch["text"]]).reshape(-1, 4)
        return [pa.array(1 / (1 + np.exp(-np.clip(rows @ shared.value.logit, -30, 30))))]

    columns = list(dict.fromkeys([*kept, "text"]))
    return map_batches(docs.select(*columns), kept, [StructField("score", DoubleType())], compute)


_ready: dict[int, object] = {}


def _classes(shared):
    """The word classes of a broadcast model, made once in each worker."""
    if shared.value is not _ready.get("model"):
        _ready.update(model=shared.value, classes=WordClasses(shared.value.stems))
    return _ready["classes"]


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    Rows whose ``crc32(doc_id) mod 5`` is 0 are held out of learning. Returns ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    found = score(docs, fit(docs.join(labels, "doc_id")), ["doc_id"])
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
