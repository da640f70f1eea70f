"""Raw lines of categorical classification files.

A line is ``target f1 f2 f3 f4 f5 f6 data_<k>`` separated by runs of ASCII white
space, usually with a leading space. Features have 3, 3, 2, 3, 4 and 2 levels
numbered from 1; the target is 0 or 1. Lines that do not parse get exactly one
reason: the first of ``blank``, ``comment``, ``token_count``, ``not_integer``,
``out_of_range``, ``bad_tag`` that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of levels of feature1..feature6, numbered from 1.
FEATURE_LEVELS = (3, 3, 2, 3, 4, 2)
FEATURE_COLUMNS = [f"feature{i}" for i in range(1, 7)]

_WS = "[ \\t\\r\\n\\x0B\\f]"
_INTEGER = "^[+-]?[0-9]+$"
_TAG = "^data_[0-9]+$"


def _tokens(line: Column) -> Column:
    trimmed = F.regexp_replace(line, f"^{_WS}+|{_WS}+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"{_WS}+")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tokenize every line and attach ``reason`` (null when the line parses)."""
    # exploding the one list of tokens keeps Spark from splitting the line again for each use of a token
    t = lines.withColumn("_tok", F.explode(F.array(_tokens(F.col("line")))))
    tok = F.col("_tok")
    fields = [F.get(tok, i) for i in range(7)]
    ints = [F.when(f.rlike(_INTEGER), f.try_cast("long")) for f in fields]
    is_int = F.lit(True)
    for f in fields:
        is_int = is_int & f.rlike(_INTEGER)
    in_range = ints[0].isin(0, 1)
    for k, levels in enumerate(FEATURE_LEVELS, start=1):
        in_range = in_range & ints[k].between(1, levels)
    stripped = F.regexp_replace(F.col("line"), f"^{_WS}+", "")
    reason = (
        F.when(F.size(tok) == 0, F.lit("blank"))
        .when(stripped.startswith("#"), F.lit("comment"))
        .when(F.size(tok) != 8, F.lit("token_count"))
        .when(~is_int, F.lit("not_integer"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range"))
        .when(~F.get(tok, 7).rlike(_TAG), F.lit("bad_tag"))
    )
    out = t.withColumn("reason", reason).withColumn("target", ints[0].cast("int"))
    for k, name in enumerate(FEATURE_COLUMNS, start=1):
        out = out.withColumn(name, ints[k].cast("int"))
    return out.withColumn("tag", F.get(tok, 7)).drop("_tok")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that parse; repeated lines are kept."""
    c = classify_lines(lines)
    return c.filter(F.col("reason").isNull()).select(
        "line_id", "concept", "file_kind", "target", *FEATURE_COLUMNS, "tag"
    )


def line_rejects(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines)
    return c.filter(F.col("reason").isNotNull()).select("line_id", "concept", "file_kind", "reason")


def fit_vocabulary(parsed: DataFrame, group_col: str = "concept") -> DataFrame:
    """One indicator position per observed (column, level) of training lines, per group.

    Positions count from 0 within the group, ordered by column number, then level.
    """
    train = parsed.filter(F.col("file_kind") == "train")
    pairs = train.select(
        group_col,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("col_no"), F.lit(name).alias("column"),
                             F.col(name).alias("level"))
                    for k, name in enumerate(FEATURE_COLUMNS, start=1)
                ]
            )
        ).alias("p"),
    ).select(group_col, "p.col_no", "p.column", "p.level")
    distinct = pairs.distinct()
    from pyspark.sql import Window

    w = Window.partitionBy(group_col).orderBy("col_no", "level")
    return distinct.withColumn("position", (F.row_number().over(w) - 1).cast("int")).select(
        group_col, "column", "level", "position", "col_no"
    )


# vocabulary entries (group, column, level) broadcast to the lines: about 50 bytes each
VOCABULARY_BROADCAST_MAX_ENTRIES = 200_000


def one_hot_encode(parsed: DataFrame, vocabulary: DataFrame, group_col: str = "concept") -> DataFrame:
    """Indicators over the group's vocabulary: 1.0 where the feature equals the level.

    The vocabulary is folded into one ordered array per group and joined to the
    lines. Groups are few and each holds every line of its group, so a shuffle join
    on the group would put a large share of the lines in one task: the folded
    vocabulary is broadcast once its entry count is checked to be small, and only a
    vocabulary beyond that bound falls back to a shuffle join, where adaptive
    execution splits hot groups.
    """
    entries = vocabulary.count()
    vocab = vocabulary.groupBy(group_col).agg(
        F.array_sort(
            F.collect_list(F.struct("position", "col_no", "level"))
        ).alias("vocab")
    )
    if entries <= VOCABULARY_BROADCAST_MAX_ENTRIES:
        vocab = F.broadcast(vocab)
    feats = F.array(*[F.col(c) for c in FEATURE_COLUMNS])
    joined = parsed.join(vocab, group_col, "left")
    indicators = F.transform(
        F.coalesce(F.col("vocab"), F.array().cast(vocab.schema["vocab"].dataType)),
        lambda v: F.when(F.get(feats, v["col_no"] - 1) == v["level"], F.lit(1.0)).otherwise(
            F.lit(0.0)
        ),
    )
    return joined.select(
        "line_id",
        group_col,
        "file_kind",
        indicators.alias("indicators"),
        F.col("target").cast("double").alias("label"),
    )
