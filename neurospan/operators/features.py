"""Feature preparation: examples, hold-out splits, scalers and standardization.

Row order only exists through an explicit key. ``holdout_split`` numbers rows
within each group by that key without a window over a whole group: all rows are
range partitioned by group and key, so tasks get about equal numbers of rows however
large a group is and however its keys are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurospan.operators.ordering import global_rank

TRAIN, VALIDATION, TEST = "train", "validation", "test"


def assemble_examples(curated: DataFrame) -> DataFrame:
    """Feature and target arrays per curated row; the row tag is dropped."""
    return curated.select("dataset", "datanumber", "features", "target")


# per-group tables (one row per dataset) up to this many rows are broadcast to the rows
GROUP_BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = GROUP_BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    Per-group tables are joined to every row of their group; a shuffle join on the
    group would send a group holding a large share of the rows to one task. The
    table is computed once, at most ``max_rows + 1`` rows reach the driver, and a
    table within the bound is broadcast from there. A larger one is returned as it
    is, for a shuffle join in which adaptive execution splits hot groups.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return small
    return F.broadcast(small.sparkSession.createDataFrame(rows, small.schema))


def positional_rank(df: DataFrame, group_cols: Sequence[str], order_col: str) -> DataFrame:
    """Add ``rank`` (0-based position of the row by ``order_col`` in its group) and ``n``.

    ``order_col`` must be unique within a group. The numbered rows are checkpointed, so
    whatever reads them afterwards doesn't compute ``df`` again.
    """
    g = list(group_cols)
    numbered = global_rank(df, [*g, order_col], "_at")
    groups = numbered.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("_first"))
    return (
        numbered.join(bounded_broadcast(groups), g)
        .withColumn("rank", F.col("_at") - F.col("_first"))
        .drop("_at", "_first")
    )


def split_label(rank: Column, n: Column, p: float, q: float) -> Column:
    """First floor(p*n) ranks train, next floor(q*n) validation, the rest test."""
    n_train = F.floor(F.lit(float(p)) * n.cast("double"))
    n_val = F.floor(F.lit(float(q)) * n.cast("double"))
    return (
        F.when(rank < n_train, F.lit(TRAIN))
        .when(rank < n_train + n_val, F.lit(VALIDATION))
        .otherwise(F.lit(TEST))
    )


def holdout_split(
    df: DataFrame,
    p: float = 0.5,
    q: float = 0.25,
    group_cols: Sequence[str] = ("dataset",),
    order_col: str = "datanumber",
) -> DataFrame:
    """Add ``split`` by row order within each group; no shuffling of rows."""
    ranked = positional_rank(df, group_cols, order_col)
    return ranked.withColumn("split", split_label(F.col("rank"), F.col("n"), p, q)).drop(
        "rank", "n"
    )


def union_splits(split_df: DataFrame) -> DataFrame:
    """Refit sets: ``fit`` = train + validation rows, ``all`` = every row, each row once per set."""
    sets = F.when(F.col("split") == F.lit(TEST), F.array(F.lit("all"))).otherwise(
        F.array(F.lit("fit"), F.lit("all"))
    )
    return split_df.withColumn("set", F.explode(sets))


def valid_vector(c: Column, width: int) -> Column:
    """True when an array has ``width`` elements, all non-null and finite."""
    return (F.size(c) == F.lit(width)) & F.forall(
        c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    )


def _std_or_one(c: Column) -> Column:
    return F.when(c.isNull() | (c == 0) | F.isnan(c), F.lit(1.0)).otherwise(c)


def fit_scaler(
    df: DataFrame,
    group_cols: Sequence[str],
    n_x: int,
    n_y: int,
    x_col: str = "features",
    y_col: str = "target",
) -> DataFrame:
    """Mean and sample deviation of every feature and target per group.

    A deviation that is 0 or undefined (a single row) becomes 1. One aggregation
    with partial aggregation; the result has one row per group.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(n_x):
        v = F.col(x_col)[i]
        aggs += [F.avg(v).alias(f"_xm{i}"), F.stddev_samp(v).alias(f"_xs{i}")]
    for j in range(n_y):
        v = F.col(y_col)[j]
        aggs += [F.avg(v).alias(f"_ym{j}"), F.stddev_samp(v).alias(f"_ys{j}")]
    g = df.groupBy(*group_cols).agg(*aggs)
    return g.select(
        *group_cols,
        "n",
        F.array(*[F.col(f"_xm{i}") for i in range(n_x)]).alias("x_mean"),
        F.array(*[_std_or_one(F.col(f"_xs{i}")) for i in range(n_x)]).alias("x_std"),
        F.array(*[F.col(f"_ym{j}") for j in range(n_y)]).alias("y_mean"),
        F.array(*[_std_or_one(F.col(f"_ys{j}")) for j in range(n_y)]).alias("y_std"),
    )


def scale_array(arr: Column, mean: Column, std: Column) -> Column:
    """Element-wise ``(v - mean) / std``; a deviation of 0 counts as 1, and no scaler changes nothing."""
    return F.transform(arr, lambda v, i: (v - F.coalesce(F.get(mean, i), F.lit(0.0))) / _std_or_one(F.get(std, i)))


def unscale_array(arr: Column, mean: Column, std: Column) -> Column:
    """Element-wise ``v * std + mean``; no scaler changes nothing."""
    return F.transform(arr, lambda v, i: v * F.coalesce(F.get(std, i), F.lit(1.0)) + F.coalesce(F.get(mean, i), F.lit(0.0)))


def standardize(examples: DataFrame, scaler: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Standardize ``features`` and ``target`` with the scaler of each row's group.

    Rows of a group without a scaler (it has no training rows) keep their values.
    """
    joined = examples.join(bounded_broadcast(scaler.drop("n")), list(group_cols), "left")
    return joined.withColumn(
        "features", scale_array(F.col("features"), F.col("x_mean"), F.col("x_std"))
    ).withColumn("target", scale_array(F.col("target"), F.col("y_mean"), F.col("y_std")))


def destandardize(standardized: DataFrame, scaler: DataFrame, group_cols: Sequence[str],
                  col: str = "target") -> DataFrame:
    joined = standardized.join(bounded_broadcast(scaler.drop("n")), list(group_cols), "left")
    return joined.withColumn(col, unscale_array(F.col(col), F.col("y_mean"), F.col("y_std")))


def threshold_classify(score: Column, threshold: float = 0.5, positive=1, negative=0) -> Column:
    """Positive label when ``score >= threshold``; null for a null or NaN score."""
    return (
        F.when(score.isNull() | F.isnan(score), F.lit(None))
        .when(score >= F.lit(float(threshold)), F.lit(positive))
        .otherwise(F.lit(negative))
    )
