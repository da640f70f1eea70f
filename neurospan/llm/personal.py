"""Personal data in texts: fixed patterns, plus wider candidates chosen by boosted trees.

The patterns for e-mail addresses, IP addresses, card numbers and phone numbers always count.
High-recall generators propose further spans, such as ``name (at) host dot com`` or numbers
with other separators. Boosted trees judge a candidate by its form and context. They learn
from the corpus itself: a candidate is a positive example if it is valid once it is written
plainly, whatever way it was written in, and if its context fits where digits alone prove little.
A threshold for each kind, calibrated for precision, selects candidates.

A candidate is described by a short code of binned properties. There are few distinct codes, so
all candidates are counted by code, the trees are fitted on the weighted codes, and the selected
codes are looked up where spans are found. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neurospan.context import read_table
from neurospan.llm.common import keeping_columns, materialize

KINDS = ("email", "ip", "card", "phone")


class Pattern(NamedTuple):
    """``gate``: a quick expression found in every text that has a valid match."""

    kind: str
    regex: str
    gate: str


#: A match can only start where a run of its first characters starts or the last match ended;
#: saying so, and never giving characters back, keeps the time in proportion to the text.
PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@[A-Za-z0-9-]",
    ),
    Pattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){15}"),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
)

GENERATORS = (
    Pattern(
        "email",
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[({]\x20?at\x20?[\])}])\x20?[A-Za-z0-9-]{1,63}+"
        r"(?:\x20?(?:\.(?!\x20[A-Z])|[\[({]\x20?dot\x20?[\])}]|\x20dot\x20)\x20?[A-Za-z0-9-]{1,63}+){1,8}+",
        r"@|[\[({]\x20?at\x20?[\])}]",
    ),
    Pattern("ip", r"(?<![0-9])[0-9]{1,3}+(?:\x20?[\[(]?[.,][\])]?\x20?[0-9]{1,3}+){3}+(?![0-9])", r"[0-9]\x20?[\[(]?[.,][\])]?\x20?[0-9]"),
    Pattern("card", r"(?<![0-9])[0-9](?:[\x20._/-]{0,2}+[0-9]){12,18}+(?![0-9])", r"[0-9](?:[\x20._/-]{0,2}+[0-9]){12}"),
    Pattern("phone", r"(?<![0-9])(?:\+|00)?+\(?[0-9]{2,4}+\)?(?:[\x20./-]{1,2}+\(?[0-9]{2,5}+\)?){2,5}+(?![0-9])", r"[0-9]\)?[\x20./-]{1,2}+\(?[0-9]"),
)

_SPAN = "array<struct<start:int,end:int,found:string>>"


def _spans(text: Column, pattern: Pattern) -> Column:
    """All matches in order, with offsets in code points.

    The pieces between matches and the matches themselves, in turn, make up the text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    gaps = F.split(text, pattern.regex, -1)
    start = lambda at, gap: at + F.length(gap)
    steps = F.aggregate(
        F.arrays_zip(found.alias("found"), F.slice(gaps, 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
        lambda state, x: F.struct(
            (start(state["at"], x["gap"]) + F.length(x["found"])).alias("at"),
            F.array_append(
                state["spans"],
                F.struct(
                    start(state["at"], x["gap"]).alias("start"),
                    (start(state["at"], x["gap"]) + F.length(x["found"])).alias("end"),
                    x["found"].alias("found"),
                ),
            ).alias("spans"),
        ),
        lambda state: state["spans"],
    )
    return F.when(text.rlike(pattern.gate), steps).otherwise(F.array().cast(_SPAN))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9; the sum ends in 0."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.length(_digits(found))
    if kind == "ip":
        parts = F.split(found, r"\.")
        return F.forall(parts, lambda p: F.length(F.regexp_replace(p, "^0+", "")).between(0, 3) & (p.substr(-3, 3).cast("int") <= 255))
    if kind == "card":
        return F.when(digits.between(16, 19), _passes_luhn(_digits(found))).otherwise(F.lit(False))
    if kind == "phone":
        return digits.between(8, 15)
    return F.lit(True)


def pattern_spans(text: Column, pattern: Pattern) -> Column:
    """The pattern's matches that are valid for its kind."""
    return F.filter(_spans(text, pattern), lambda s: _valid(pattern.kind, s["found"]))


def _code(kind: str, text: Column, span: Column) -> Column:
    """Form and context of a candidate, as one small whole number for each property."""
    before = text.substr(F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    after = text.substr(span["end"] + 1, F.lit(1))
    found = span["found"]
    digits = F.length(_digits(found))
    marks = F.regexp_replace(found, r"[A-Za-z0-9]+", "")
    cue = F.lower(before)
    flag = lambda condition: F.when(condition, 1).otherwise(0)
    return F.array(
        F.lit(KINDS.index(kind)),
        F.least(digits, F.lit(20)),
        F.least(F.length(marks), F.lit(9)),
        flag(found.rlike(r"\x20")),
        flag(found.rlike(r"[\[({]")),
        flag(found.startswith("+")) + 2 * flag(found.contains("@")),
        flag(before.rlike(r"[A-Za-z0-9]$")) + 2 * flag(after.rlike(r"^[A-Za-z0-9]")),
        F.when(cue.rlike(r"mail|contact|write"), 1).when(cue.rlike(r"tel|phone|call|mobile|fax"), 2)
        .when(cue.rlike(r"card|visa|credit|iban"), 3).when(cue.rlike(r"\bip\b|server|host|address"), 4).otherwise(0),
    )


def _confirmed(kind: str, found: Column, code: Column) -> Column:
    """Whether a candidate is valid once its separators are replaced by the usual ones."""
    digits, cue = F.length(_digits(found)), code[7]
    if kind == "email":
        plain = F.regexp_replace(found, r"\x20?[\[({]\x20?at\x20?[\])}]\x20?", "@")
        plain = F.regexp_replace(plain, r"\x20?[\[({]\x20?dot\x20?[\])}]\x20?|\x20+dot\x20+", ".")
        return F.regexp_replace(plain, r"\x20", "").rlike(r"^[^@]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}$")
    if kind == "ip":  # four numbers in a list are no address
        plain = F.regexp_replace(found, "[^0-9]+", ".")
        return _valid(kind, F.regexp_replace(plain, r"\.$", "")) & (~found.rlike(r"[\x20,]") | found.rlike(r"[\[(]") | (cue == 4))
    if kind == "card":
        return F.when(digits.between(16, 19) | (digits.between(13, 15) & (cue == 3)), _passes_luhn(_digits(found))).otherwise(F.lit(False))
    date = found.rlike(r"^(?:[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4})(?![0-9])")
    grouped = found.rlike(r"^\(?[0-9]{3}\)?[\x20./-]{1,2}[0-9]{3}[\x20./-][0-9]{4}$")
    return _valid(kind, found) & ~date & (found.rlike(r"^(?:\+|00)") | grouped | (cue == 2))


def _candidates(text: Column, generator: Pattern) -> Column:
    """Candidates with their codes and whether they are valid when written plainly."""
    return F.transform(
        _spans(text, generator),
        lambda s: F.struct(
            F.lit(generator.kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            _code(generator.kind, text, s).alias("code"),
            _confirmed(generator.kind, s["found"], _code(generator.kind, text, s)).alias("confirmed"),
        ),
    )


def select_codes(docs: DataFrame, precision: float = 0.9) -> list[list[int]]:
    """The codes of candidates that are personal data with at least this precision.

    All candidates of all texts count. Half of them, by a hash of the text, fit the trees; the
    other half calibrates each kind's threshold: the lowest score from which confirmed
    candidates make up ``precision`` of all above it, with three more misses added so that a
    few examples are no proof. Codes are bins, so their number has a bound that doesn't depend on
    the data.
    """
    text = F.col("text")
    counted = materialize(
        docs.select(
            F.explode(F.concat(*[_candidates(text, g) for g in GENERATORS])).alias("c"),
            (F.crc32(text.cast("binary")) % 2).alias("half"),
        )
        .groupBy("c.code", "half")
        .agg(F.count("*").cast("double").alias("n"), F.sum(F.col("c.confirmed").cast("double")).alias("good"))
    )
    outcomes = (
        counted.where("half = 0")
        .select("code", F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("good")).alias("weight")),
        )).alias("o"))
        .where("o.weight > 0").select("code", "o.label", "o.weight")
    )
    if outcomes.select("label").distinct().count() < 2:
        return []
    outcomes = outcomes.coalesce(1).cache()
    names = ["kind", "digits", "marks", "spaced", "bracketed", "sign", "sides", "cue"]
    wide = lambda df: VectorAssembler(inputCols=names, outputCol="features").transform(
        df.select("*", *[F.col("code")[i].cast("double").alias(n) for i, n in enumerate(names)])
    )
    trees = GBTClassifier(weightCol="weight", maxIter=8, maxDepth=4, seed=1).fit(wide(outcomes))
    outcomes.unpersist()
    totals = counted.groupBy("code").agg(
        F.sum(F.when(F.col("half") == 1, F.col("n")).otherwise(0.0)).alias("n"),
        F.sum(F.when(F.col("half") == 1, F.col("good")).otherwise(0.0)).alias("good"),
    )
    scored = (
        trees.transform(wide(totals))
        .select("code", "n", "good", F.round(vector_to_array("probability")[1], 6).alias("chance"))
        .orderBy(F.desc("chance"), "code").collect()
    )
    selected: list[list[int]] = []
    for kind in range(len(KINDS)):
        own = [r for r in scored if r["code"][0] == kind]
        n = good = 0.0
        last = 0
        for i, r in enumerate(own):
            n, good = n + r["n"], good + r["good"]
            if (i + 1 == len(own) or own[i + 1]["chance"] < r["chance"]) and good / (n + 3) >= precision:
                last = i + 1
        selected += [list(r["code"]) for r in own[:last]]
    return selected


def _has_code(known: Column):
    return lambda c: F.array_contains(known, c["code"])


def _as_item(kind: str):
    return lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def _is_kind(kind: str):
    return lambda s: s["kind"] == kind


def personal_spans(text: Column, selected: list[list[int]]) -> dict[str, Column]:
    """For each kind, the pattern's spans; under ``"added"``, the chosen candidates that don't
    overlap any of them, in the order of kinds."""
    text = F.coalesce(text, F.lit(""))
    spans = {p.kind: pattern_spans(text, p) for p in PATTERNS}
    if not selected:
        spans["added"] = F.array().cast("array<struct<kind:string,start:int,end:int>>")
        return spans
    added = []
    for g in GENERATORS:
        own = sorted(c for c in selected if c[0] == KINDS.index(g.kind))
        if own:
            known = F.array(*[F.array(*[F.lit(x) for x in c]) for c in own])
            chosen = F.filter(_candidates(text, g), _has_code(known))
            added.append(F.transform(chosen, _as_item(g.kind)))
    spans["added"] = F.concat(*added) if added else F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return spans


def find_personal(docs: DataFrame, selected: list[list[int]]) -> DataFrame:
    """Add ``_base`` and ``_all`` to ``docs``: arrays of (kind, start, end) of the patterns'
    spans, and of those with the chosen candidates, both by kind and start."""
    spans = personal_spans(F.col("text"), selected)
    names = [f"_{k}" for k in spans]
    found = docs.select("*", *[c.alias(n) for n, c in zip(names, spans.values())])
    base = F.concat(*[F.transform(F.col(f"_{k}"), _as_item(k)) for k in KINDS])
    found = found.select("*", base.alias("_base"))
    apart = lambda a: ~F.exists("_base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"])
    merged = F.concat("_base", F.filter("_added", apart))
    order = lambda a, b: (
        F.when(rank(a) != rank(b), F.signum(rank(a) - rank(b)))
        .otherwise(F.signum(a["start"] - b["start"])).cast("int")
    )
    every = F.when(F.size("_added") == 0, F.col("_base")).otherwise(F.array_sort(merged, order))
    return found.select("*", every.alias("_all")).drop(*names)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and ``base_sha256`` of
    the patterns' spans; and ``spans``, which also has the chosen candidates. Spans read
    ``kind:start:end``, joined by commas, in code points with the end exclusive.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal(docs, select_codes(docs))
    counts = [
        F.size(F.filter("_base", _is_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("_base"), 256).alias("base_sha256"), _listed("_all").alias("spans"))


@keeping_columns("text", "n_chars")
def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Of overlapping spans, the one that starts first is replaced whole and the other's rest with
    it. ``n_chars``, if there, follows the new text. Other columns and rows stay.
    """
    columns = docs.columns
    found = find_personal(docs.select("*"), select_codes(docs.select("text")))
    ordered = F.array_sort("_all", lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))
    text = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] < state["at"], state["out"]).otherwise(
                F.concat(
                    state["out"], F.col("text").substr(state["at"] + 1, s["start"] - state["at"]),
                    F.lit("["), F.upper(s["kind"]), F.lit("]"),
                )
            ).alias("out"),
        ),
        lambda state: F.concat(state["out"], F.col("text").substr(state["at"] + 1, F.length("text"))),
    )
    new = found.withColumn("text", F.when(F.size("_all") == 0, F.col("text")).otherwise(text))
    if "n_chars" in columns:
        new = new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return new.select(*columns)
