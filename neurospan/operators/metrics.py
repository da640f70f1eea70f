"""Error metrics as aggregations (partial aggregation on the map side).

* MSE sums the squared error over outputs and divides by rows only.
* MEE is the mean over rows of the Euclidean error (not the root of the MSE).
* The zero-one loss squares label differences, so with +/-1 labels a miss costs 4.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurospan.functions.columns import squared_distance
from neurospan.operators.features import threshold_classify


def squared_error(target: Column, pred: Column) -> Column:
    return squared_distance(target, pred)


def regression_errors(df: DataFrame, group_cols: Sequence[str], target: str = "target",
                      pred: str = "pred") -> DataFrame:
    """``n, mse, mee`` per group over rows with a prediction."""
    sq = squared_error(F.col(target), F.col(pred))
    return (
        df.filter(F.col(pred).isNotNull())
        .withColumn("_sq", sq)
        .groupBy(*group_cols)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("_sq").alias("mse"),
            F.avg(F.sqrt("_sq")).alias("mee"),
        )
    )


def zero_one_loss(df: DataFrame, group_cols: Sequence[str], label: str, score: str,
                  threshold: float = 0.5, positive=1, negative=0) -> DataFrame:
    pred = threshold_classify(F.col(score), threshold, positive, negative).cast("double")
    diff = F.col(label) - pred
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(diff * diff).alias("loss"),
        F.sum((F.col(label) != pred).cast("long")).alias("misses"),
    )


def accuracy(df: DataFrame, group_cols: Sequence[str], label: str, score: str,
             threshold: float = 0.5, positive=1, negative=0) -> DataFrame:
    pred = threshold_classify(F.col(score), threshold, positive, negative).cast("double")
    right = F.coalesce((F.col(label) == pred).cast("double"), F.lit(0.0))
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(right) / F.count(F.lit(1))).alias("accuracy"),
    )


def mean_and_variance(df: DataFrame, metric_cols: Sequence[str]) -> DataFrame:
    """Per metric: non-null count, mean and population variance."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("v"))
                      for c in metric_cols])
        ).alias("s")
    ).select("s.metric", "s.v")
    return stacked.filter(F.col("v").isNotNull()).groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.var_pop("v").alias("variance")
    )
