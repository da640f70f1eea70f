"""Jobs over logged training runs (``run_configs``) and their per-epoch metrics.

Metric rows can be delivered twice (identical copies) and out of order, so every
job first keeps one row per ``(run_id, epoch, split)``. Windows are partitioned by
run, so a window partition holds at most one run's epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neurospan.context import read_table
from neurospan.functions.columns import is_finite
from neurospan.operators import search

DIVERGENCE_LIMIT = 1e4

# DuckDB statements of the same results over the input tables, used as test oracles.
CONVERGENCE_EPOCH_SQL = """
WITH m AS (SELECT DISTINCT run_id, epoch, mse FROM epoch_metrics WHERE split = 'training'),
changes AS (
  SELECT c.run_id, cur.epoch, abs((prev.mse - cur.mse) / prev.mse) * 100 AS change, c.tolerance
  FROM run_configs c
  JOIN m cur ON cur.run_id = c.run_id
  JOIN m prev ON prev.run_id = cur.run_id AND prev.epoch = cur.epoch - 1
  WHERE cur.epoch >= 1 AND c.tolerance > 0 AND isfinite(prev.mse) AND isfinite(cur.mse)
    AND prev.mse <> 0
)
SELECT c.run_id,
       CAST(min(x.epoch) FILTER (WHERE x.change < x.tolerance) AS INTEGER) AS epoch
FROM run_configs c LEFT JOIN changes x ON x.run_id = c.run_id
GROUP BY c.run_id
"""

DIVERGENCE_EPOCH_SQL = """
WITH m AS (SELECT DISTINCT run_id, epoch, split, mse FROM epoch_metrics)
SELECT run_id,
       CAST(min(epoch) FILTER (WHERE split = 'training' AND epoch >= 1
                               AND (NOT isfinite(mse) OR mse > 10000.0)) AS INTEGER) AS epoch
FROM m GROUP BY run_id
"""

FINAL_VALIDATION_SQL = """
WITH v AS (SELECT DISTINCT run_id, epoch, task_metric FROM epoch_metrics
           WHERE split = 'validation'),
last AS (SELECT run_id, task_metric,
                row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) AS r FROM v)
SELECT c.*, l.task_metric AS validation_error
FROM run_configs c JOIN last l ON l.run_id = c.run_id AND l.r = 1
WHERE isfinite(l.task_metric)
"""

BEST_PER_ARCHITECTURE_SQL = f"""
WITH runs AS ({FINAL_VALIDATION_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed, stage, arch_idx
                                       ORDER BY validation_error, comb, run_id) AS r FROM runs)
SELECT seed, stage, arch_idx, run_id, comb, widths, eta, decay, momentum, validation_error
FROM ranked WHERE r = 1
"""

BEST_OVERALL_SQL = f"""
WITH w AS ({BEST_PER_ARCHITECTURE_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seed, stage
                                       ORDER BY round_even(validation_error, 4), arch_idx) AS r
           FROM w)
SELECT seed, stage, arch_idx, run_id, widths, eta, decay, momentum, validation_error
FROM ranked WHERE r = 1
"""

LATE_METRIC_ARRIVALS_SQL = """
WITH m AS (SELECT DISTINCT run_id, epoch, split, emitted_at FROM epoch_metrics),
later AS (
  SELECT *, min(emitted_at) OVER (PARTITION BY run_id, split ORDER BY epoch DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS first_later
  FROM m
)
SELECT run_id, epoch, split, emitted_at,
       CAST(floor((epoch_us(emitted_at) - epoch_us(first_later)) / 1000000) AS BIGINT)
         AS delay_seconds
FROM later WHERE first_later < emitted_at
"""

RUN_STATUS_SUMMARY_SQL = f"""
WITH div AS ({DIVERGENCE_EPOCH_SQL}),
conv AS ({CONVERGENCE_EPOCH_SQL}),
fin AS (SELECT DISTINCT c.run_id FROM run_configs c JOIN epoch_metrics m
        ON m.run_id = c.run_id AND m.split = 'training' AND m.epoch = c.max_epochs),
status AS (
  SELECT c.seed, c.stage,
         CASE WHEN d.epoch IS NOT NULL THEN 'diverged'
              WHEN v.epoch IS NOT NULL THEN 'converged'
              WHEN f.run_id IS NOT NULL THEN 'finished'
              ELSE 'incomplete' END AS status
  FROM run_configs c
  LEFT JOIN div d ON d.run_id = c.run_id
  LEFT JOIN conv v ON v.run_id = c.run_id
  LEFT JOIN fin f ON f.run_id = c.run_id
)
SELECT seed, stage, status, count(*) AS runs FROM status GROUP BY seed, stage, status
"""

PARAMETER_GRID_SQL = """
SELECT s.space_id, CAST(a.i AS INTEGER) AS arch_idx,
       CAST((e.i * len(s.decay_values) + d.i) * len(s.momentum_values) + m.i AS INTEGER) AS comb,
       list_concat(list_transform(range(s.hidden_layers), lambda x: s.hidden_widths[a.i + 1]),
                   [s.n_outputs]) AS widths,
       s.eta_values[e.i + 1] AS eta, s.decay_values[d.i + 1] AS decay,
       s.momentum_values[m.i + 1] AS momentum
FROM search_spaces s
CROSS JOIN LATERAL (SELECT unnest(range(len(s.hidden_widths))) AS i) a
CROSS JOIN LATERAL (SELECT unnest(range(len(s.eta_values))) AS i) e
CROSS JOIN LATERAL (SELECT unnest(range(len(s.decay_values))) AS i) d
CROSS JOIN LATERAL (SELECT unnest(range(len(s.momentum_values))) AS i) m
"""


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch metrics with redelivered copies counted once."""
    return read_table(spark, data_dir, "epoch_metrics").dropDuplicates(
        ["run_id", "epoch", "split"]
    )


def _configs(spark, data_dir):
    return read_table(spark, data_dir, "run_configs")


def convergence_by_run(metrics: DataFrame, configs: DataFrame) -> DataFrame:
    train = metrics.filter(F.col("split") == "training").select("run_id", "epoch", "mse")
    w = Window.partitionBy("run_id").orderBy("epoch")
    prev = train.withColumn("_pe", F.lag("epoch").over(w)).withColumn(
        "_pm", F.lag("mse").over(w)
    )
    tol = configs.select("run_id", "tolerance")
    change = F.abs((F.col("_pm") - F.col("mse")) / F.col("_pm")) * F.lit(100.0)
    hits = (
        prev.join(tol, "run_id")
        .filter(
            (F.col("epoch") >= 1)
            & (F.col("_pe") == F.col("epoch") - 1)
            & (F.col("tolerance") > 0)
            & is_finite(F.col("_pm"))
            & is_finite(F.col("mse"))
            & (F.col("_pm") != 0)
        )
        .filter(change < F.col("tolerance"))
        .groupBy("run_id")
        .agg(F.min("epoch").alias("epoch"))
    )
    return configs.select("run_id").join(hits, "run_id", "left")


def divergence_by_run(metrics: DataFrame, limit: float = DIVERGENCE_LIMIT) -> DataFrame:
    runs = metrics.select("run_id").distinct()
    bad = (
        metrics.filter(
            (F.col("split") == "training")
            & (F.col("epoch") >= 1)
            & (~is_finite(F.col("mse")) | (F.col("mse") > F.lit(float(limit))))
        )
        .groupBy("run_id")
        .agg(F.min("epoch").alias("epoch"))
    )
    return runs.join(bad, "run_id", "left")


def convergence_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """First epoch whose relative change of training MSE is below the run's tolerance."""
    return convergence_by_run(metric_rows(spark, data_dir), _configs(spark, data_dir)).select(
        "run_id", F.col("epoch").cast("int")
    )


def divergence_epoch(spark: SparkSession, data_dir: str,
                     limit: float = DIVERGENCE_LIMIT) -> DataFrame:
    """First epoch after the start with training MSE above the limit or not finite."""
    return divergence_by_run(metric_rows(spark, data_dir), limit).select(
        "run_id", F.col("epoch").cast("int")
    )


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per seed, stage and status (diverged, converged, finished, incomplete)."""
    m = metric_rows(spark, data_dir)
    configs = _configs(spark, data_dir)
    conv = convergence_by_run(m, configs).withColumnRenamed("epoch", "_conv")
    div = divergence_by_run(m).withColumnRenamed("epoch", "_div")
    last_train = (
        m.filter(F.col("split") == "training")
        .select("run_id", F.col("epoch").alias("_e"))
    )
    finished = (
        configs.select("run_id", "max_epochs")
        .join(last_train, "run_id")
        .filter(F.col("_e") == F.col("max_epochs"))
        .select("run_id")
        .distinct()
        .withColumn("_finished", F.lit(True))
    )
    j = (
        configs.select("run_id", "seed", "stage")
        .join(div, "run_id", "left")
        .join(conv, "run_id", "left")
        .join(finished, "run_id", "left")
    )
    status = (
        F.when(F.col("_div").isNotNull(), F.lit("diverged"))
        .when(F.col("_conv").isNotNull(), F.lit("converged"))
        .when(F.col("_finished").isNotNull(), F.lit("finished"))
        .otherwise(F.lit("incomplete"))
    )
    return j.groupBy("seed", "stage", status.alias("status")).agg(
        F.count(F.lit(1)).alias("runs")
    )


def final_validation_errors(metrics: DataFrame) -> DataFrame:
    """Per run: the validation task metric at its largest epoch with a validation row."""
    val = metrics.filter(F.col("split") == "validation")
    return val.groupBy("run_id").agg(
        F.max_by("task_metric", "epoch").alias("validation_error")
    )


def best_per_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (seed, stage, arch_idx): the run with the lowest final validation error."""
    errors = final_validation_errors(metric_rows(spark, data_dir))
    runs = _configs(spark, data_dir).join(errors, "run_id")
    return search.best_per_architecture(runs)


def best_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (seed, stage): the architecture winner with the lowest error at four decimals."""
    return search.best_overall(best_per_architecture(spark, data_dir))


def coarse_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_overall(spark, data_dir).filter(F.col("stage") == "coarse")


def refine_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined learning rate, decay and momentum grid around each coarse winner."""
    grid = search.refine_parameters(coarse_winners(spark, data_dir))
    return grid.select("seed", "comb", "eta", "decay", "momentum")


def refine_architectures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hidden widths +5, unchanged and -5 around each coarse winner."""
    return search.refine_architectures(coarse_winners(spark, data_dir)).select(
        "seed", "arch_idx", "widths"
    )


def late_metric_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric rows emitted after a later epoch of the same run and split, with the delay."""
    m = metric_rows(spark, data_dir)
    later = Window.partitionBy("run_id", "split").orderBy(F.desc("epoch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_min = m.withColumn("_first_later", F.min("emitted_at").over(later))
    late = with_min.filter(F.col("_first_later") < F.col("emitted_at"))
    micros = F.unix_micros("emitted_at") - F.unix_micros("_first_later")
    return late.select(
        "run_id", "epoch", "split", "emitted_at",
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of every search space: architecture x learning rate x decay x momentum."""
    return search.parameter_grid(read_table(spark, data_dir, "search_spaces")).select(
        "space_id", "arch_idx", "comb", "widths", "eta", "decay", "momentum"
    )


def init_weights(spark: SparkSession, data_dir: str, n_inputs: int = 12,
                 weight_range: float = 0.7) -> DataFrame:
    """Reproducible initial weights of every distinct (seed, widths) of the search runs."""
    nets = _configs(spark, data_dir).select("seed", "widths").distinct()
    return search.initial_weight_table(nets, n_inputs, weight_range)


def summarize_curves(metrics: DataFrame) -> DataFrame:
    """Per run, its best epoch by validation error and the errors at its last epoch.

    ``metrics`` has one row per (run_id, epoch, split). Null, NaN and infinite errors are
    missing. ``gap`` is validation minus training error at the last epoch.
    """
    error = F.when(is_finite(F.col("task_metric")), F.col("task_metric"))
    validation = F.when(F.col("split") == "validation", error)
    training = F.when(F.col("split") == "training", error)
    epochs = (
        metrics.filter(F.col("split").isin("training", "validation"))
        .groupBy("run_id", "epoch")
        .agg(F.max(training).alias("t"), F.max(validation).alias("v"))
    )
    best = F.min(F.when(F.col("v").isNotNull(), F.struct("v", "epoch")))
    last = F.max_by(F.struct("epoch", "t", "v"), "epoch")
    return epochs.groupBy("run_id").agg(best.alias("b"), last.alias("l")).select(
        "run_id",
        F.col("b.epoch").alias("best_epoch"),
        F.col("b.v").alias("best_validation_error"),
        F.col("l.epoch").alias("last_epoch"),
        F.col("l.t").alias("training_error"),
        F.col("l.v").alias("validation_error"),
        (F.col("l.v") - F.col("l.t")).alias("gap"),
    )


def curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trained run, the epoch of lowest validation error and the gap at the end."""
    return summarize_curves(metric_rows(spark, data_dir))


def effects_of_settings(configs: DataFrame, errors: DataFrame, winners: DataFrame) -> DataFrame:
    """Per stage, setting and value: how many runs had it, failed and won, and their errors.

    ``errors`` has ``run_id`` and ``validation_error`` (missing, null or not finite: failed);
    ``winners`` has the ``run_id`` of each architecture's best run.
    """
    settings = {"width": F.get("widths", F.lit(0)), "eta": F.col("eta"), "decay": F.col("decay"),
                "momentum": F.col("momentum")}
    won = winners.select("run_id", F.lit(1).alias("_won"))
    runs = configs.join(errors, "run_id", "left").join(won, "run_id", "left")
    error = F.when(is_finite(F.col("validation_error")), F.col("validation_error"))
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("parameter"), value.cast("double").alias("value"))
        for name, value in settings.items()
    ]))
    return (
        runs.select("stage", error.alias("error"), "_won", values.alias("s"))
        .groupBy("stage", F.col("s.parameter").alias("parameter"), F.col("s.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("runs"),
             F.count(F.when(F.col("error").isNull(), 1)).alias("failed"),
             F.mean("error").alias("mean_error"), F.min("error").alias("lowest_error"),
             F.count("_won").alias("wins"))
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How runs with each width, learning rate, decay and momentum did."""
    errors = final_validation_errors(metric_rows(spark, data_dir))
    return effects_of_settings(_configs(spark, data_dir), errors,
                               best_per_architecture(spark, data_dir))
