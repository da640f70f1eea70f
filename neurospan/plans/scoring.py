"""Jobs that apply stored networks: scoring, evaluation, layer views, activations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from neurospan.context import read_table, table_path
from neurospan.functions import activations as acts
from neurospan.functions.columns import all_finite, is_finite, squared_distance
from neurospan.operators import features as feat
from neurospan.operators import metrics
from neurospan.operators.network import Network, affine_expr, layer_outputs, predict_column, predict_keyed
from neurospan.operators.ordering import global_rank
from neurospan.plans.curation import curated_rows, split_rows
from neurospan.sources import registry
from neurospan.sources.labelled import FEATURES, TARGETS

DEFAULT_SEED = 6
DEFAULT_TAG = "retrained"
DEFAULT_DATASET = "ridge_2024"

# DuckDB statements of the activation queries over blind_rows, used as test oracles.
_BLIND_FEATURE_VALUES_SQL = """
SELECT row_id, CAST(k AS INTEGER) AS k,
       [feature1, feature2, feature3, feature4, feature5, feature6, feature7, feature8,
        feature9, feature10, feature11, feature12][k] AS x
FROM blind_rows CROSS JOIN range(1, 13) t(k)
"""

IDENTITY_OVER_BLIND_FEATURES_SQL = f"""
SELECT row_id, k, x AS value, CASE WHEN x IS NOT NULL THEN 1.0 END AS derivative
FROM ({_BLIND_FEATURE_VALUES_SQL})
"""

RELU_OVER_BLIND_FEATURES_SQL = f"""
SELECT row_id, k,
       CASE WHEN isnan(x) THEN x WHEN x > 0 THEN x WHEN x IS NOT NULL THEN 0.0 END AS value,
       CASE WHEN isnan(x) THEN 0.0 WHEN x > 0 THEN 1.0 WHEN x IS NOT NULL THEN 0.0 END
         AS derivative
FROM ({_BLIND_FEATURE_VALUES_SQL})
"""

SIGMOID_OVER_BLIND_FEATURES_SQL = f"""
SELECT row_id, k, s AS value, s * (1.0 - s) AS derivative
FROM (SELECT row_id, k, 1.0 / (1.0 + exp(-x)) AS s FROM ({_BLIND_FEATURE_VALUES_SQL}))
"""

TANH_OVER_BLIND_FEATURES_SQL = f"""
SELECT row_id, k, t AS value, (1.0 - t * t) / 2.0 AS derivative
FROM (SELECT row_id, k, tanh(x / 2.0) AS t FROM ({_BLIND_FEATURE_VALUES_SQL}))
"""

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("datanumber", T.LongType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("pred", T.ArrayType(T.DoubleType())),
    ]
)


def blind_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    blind = read_table(spark, data_dir, "blind_rows")
    return blind.select(
        "row_id", "dataset", "datanumber", F.array(*FEATURES).alias("features"),
        all_finite([F.col(c) for c in FEATURES]).alias("valid"),
    )


def stored_network(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                   tag: str = DEFAULT_TAG, model_id: str | None = None) -> Network | None:
    return registry.load_network(
        read_table(spark, data_dir, "model_registry"), read_table(spark, data_dir, "model_layers"),
        seed, tag, model_id,
    )


def score_unlabelled(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                     tag: str = DEFAULT_TAG) -> DataFrame:
    """Score every unlabelled row with the current valid (seed, tag) model, in target units.

    Empty when the model is absent or invalid; ``pred`` is null for rows with a
    null or non-finite feature.
    """
    net = stored_network(spark, data_dir, seed, tag)
    if net is None:
        return spark.createDataFrame([], SCORE_SCHEMA)
    rows = blind_examples(spark, data_dir).select("row_id", "dataset", "datanumber", "features")
    scored = predict_column(rows, net)
    return scored.select("row_id", "dataset", "datanumber",
                         F.lit(net.model_id).alias("model_id"), "pred")


def error_of_each(examples: DataFrame, nets: list[Network]) -> DataFrame:
    """``dataset`` and ``mee``: each network's mean Euclidean error on the dataset's examples.

    All networks score a row while it is read, so the rows are passed over once.
    """
    scored = examples.select("dataset", "features", "target")
    for i, net in enumerate(nets):
        scored = predict_column(scored, net, out_col=f"p{i}")
    errors = [F.avg(F.sqrt(squared_distance(F.col(f"p{i}"), F.col("target")))) for i in range(len(nets))]
    return scored.groupBy("dataset").agg(F.array(*errors).alias("mee"))


def score_by_best_seed(examples: DataFrame, rows: DataFrame, tested: dict[int, Network],
                       final: dict[int, Network]) -> DataFrame:
    """Score each dataset's ``rows`` with the final network of the seed whose tested network has the
    lowest finite error on the dataset's ``examples``; ties go to the smaller seed.

    Returns ``row_id``, ``dataset``, ``seed``, ``test_mee``, ``model_id`` and ``pred``. All but the
    first two are null for datasets without a finite error.
    """
    seeds = sorted(tested.keys() & final.keys())
    none = F.lit(None)
    if not seeds:
        return rows.select("row_id", "dataset", none.cast("long").alias("seed"), none.cast("double").alias("test_mee"),
                           none.cast("string").alias("model_id"), none.cast("array<double>").alias("pred"))
    errors = error_of_each(examples, [tested[s] for s in seeds])
    order = [F.struct(F.get("mee", F.lit(i)).alias("test_mee"), F.lit(s).cast("long").alias("seed"),
                      F.lit(final[s].model_id).alias("model_id")) for i, s in enumerate(seeds)]
    best = F.array_min(F.filter(F.array(*order), lambda e: is_finite(e["test_mee"])))
    winners = feat.bounded_broadcast(errors.select("dataset", best.alias("best")))
    chosen = rows.join(winners, "dataset", "left").select(
        "row_id", "dataset", "best.seed", "best.test_mee", "best.model_id", "features",
        F.coalesce(F.col("best.seed").cast("string"), F.lit("")).alias("key"))
    scored = predict_keyed(chosen, "key", {str(s): final[s] for s in seeds})
    return scored.select("row_id", "dataset", "seed", "test_mee", "model_id", "pred")


def score_with_best_seed(spark: SparkSession, data_dir: str, seeds: Sequence[int] = range(1, 7)) -> DataFrame:
    """Test the stored models of several seeds on every dataset's test rows, and score its
    unlabelled rows with the best seed's final model.

    A seed takes part if its current models with and without the test rows in their training
    (tags ``retrained`` and the empty one) are both valid and fit the tables' features and targets.
    """
    found = registry.load_networks(read_table(spark, data_dir, "model_registry"),
                                   read_table(spark, data_dir, "model_layers"), seeds, ("", DEFAULT_TAG))
    tested, final = (
        {seed: net for (seed, of), net in found.items()
         if of == tag and (net.n_inputs, net.n_outputs) == (len(FEATURES), len(TARGETS))}
        for tag in ("", DEFAULT_TAG)
    )
    test = split_rows(spark, data_dir).where(F.col("split") == feat.TEST)
    return score_by_best_seed(test, blind_examples(spark, data_dir), tested, final)


def write_predictions(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                      seed: int = DEFAULT_SEED, tag: str = DEFAULT_TAG,
                      comments=("predictions of the stored model",),
                      path: str | None = None) -> DataFrame:
    """Write one dataset's predictions as a commented CSV folder, ordered by position.

    Each comment line comes first, prefixed by '# '; then ``position,out1,out2,out3``
    lines without a header, positions 1-based in datanumber order. Rows without a
    prediction keep their position with empty outputs.
    """
    net = stored_network(spark, data_dir, seed, tag)
    schema = "position bigint, datanumber bigint, out1 double, out2 double, out3 double"
    if net is None:
        return spark.createDataFrame([], schema)
    if net.n_outputs != 3:
        raise ValueError(f"model {net.model_id} has {net.n_outputs} outputs, not 3")
    rows = blind_examples(spark, data_dir).filter(F.col("dataset") == dataset)
    scored = predict_column(rows.select("row_id", "datanumber", "features"), net)
    ranked = global_rank(scored, ["datanumber", "row_id"], "position")
    out = ranked.select(
        "position", "datanumber",
        *[F.get(F.col("pred"), k).alias(f"out{k + 1}") for k in range(3)],
    )
    target = path or table_path(spark, data_dir, f"predictions/{dataset}")
    line = F.concat_ws(
        ",", F.col("position").cast("string"),
        *[F.coalesce(F.col(f"out{k}").cast("string"), F.lit("")) for k in (1, 2, 3)],
    )
    data_lines = out.select(F.col("position").alias("_k"), line.alias("value"))
    comment_rows = [(-(len(comments) - i), f"# {c}") for i, c in enumerate(comments)]
    comment_lines = spark.createDataFrame(comment_rows, "_k bigint, value string")
    (
        comment_lines.unionByName(data_lines)
        .repartitionByRange("_k")
        .sortWithinPartitions("_k")
        .select("value")
        .write.mode("overwrite")
        .text(target)
    )
    return out


def predictions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                tag: str = DEFAULT_TAG) -> DataFrame | None:
    net = stored_network(spark, data_dir, seed, tag)
    if net is None:
        return None
    cur = curated_rows(spark, data_dir).select("dataset", "datanumber", "features", "target")
    return predict_column(cur, net)


def predict(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
            tag: str = DEFAULT_TAG) -> DataFrame:
    """Predictions of the stored model for every curated labelled row."""
    p = predictions(spark, data_dir, seed, tag)
    if p is None:
        return spark.createDataFrame([], "dataset string, datanumber bigint, pred array<double>")
    return p.select("dataset", "datanumber", "pred")


def _errors(spark, data_dir, seed, tag):
    p = predictions(spark, data_dir, seed, tag)
    if p is None:
        return spark.createDataFrame([], "dataset string, n bigint, mse double, mee double")
    return metrics.regression_errors(p, ["dataset"])


def mean_squared_error(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       tag: str = DEFAULT_TAG) -> DataFrame:
    """Per dataset: mean over rows of the squared Euclidean error, in target units."""
    return _errors(spark, data_dir, seed, tag).select("dataset", "n", "mse")


def mean_euclidean_error(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         tag: str = DEFAULT_TAG) -> DataFrame:
    """Per dataset: mean over rows of the Euclidean error, in target units."""
    return _errors(spark, data_dir, seed, tag).select("dataset", "n", "mee")


def importance_of_features(examples: DataFrame, net: Network) -> DataFrame:
    """How much a network's error rises when a feature always has its mean.

    Each row is scored as it is (k = 0) and once for each feature k; the copies are summed
    up per dataset in the same task, so only errors are shuffled.
    """
    means = F.array(*[F.lit(float(v)) for v in net.scaler.x_mean])
    copies = examples.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(net.n_inputs))))
    without = F.transform("features", lambda v, i: F.when(i == F.col("k") - 1, F.get(means, i)).otherwise(v))
    errors = metrics.regression_errors(
        predict_column(copies.withColumn("features", without), net), ["dataset", "k"])
    whole = F.max(F.when(F.col("k") == 0, F.col("mee"))).over(Window.partitionBy("dataset"))
    return errors.select("dataset", "k", "n", whole.alias("mee"), F.col("mee").alias("mee_without")).filter(
        "k > 0").withColumn("importance", F.col("mee_without") - F.col("mee"))


def feature_importance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       tag: str = DEFAULT_TAG) -> DataFrame:
    """Per dataset and feature, how much the stored model relies on that feature."""
    net = stored_network(spark, data_dir, seed, tag)
    if net is None:
        return spark.createDataFrame([], "dataset string, k int, n bigint, mee double, "
                                         "mee_without double, importance double")
    return importance_of_features(
        curated_rows(spark, data_dir).select("dataset", "features", "target"), net)


def prediction_vs_target(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                         tag: str = DEFAULT_TAG) -> DataFrame:
    """Each prediction beside its target, per row and output."""
    p = predictions(spark, data_dir, seed, tag)
    if p is None:
        return spark.createDataFrame(
            [], "dataset string, datanumber bigint, k int, pred double, target double, "
                "error double")
    z = p.select("dataset", "datanumber",
                 F.posexplode(F.arrays_zip("pred", "target")).alias("k", "pt"))
    return z.select(
        "dataset", "datanumber", F.col("k").cast("int"),
        F.col("pt.pred").alias("pred"), F.col("pt.target").alias("target"),
        (F.col("pt.pred") - F.col("pt.target")).alias("error"),
    )


def prediction_extents(spark: SparkSession, data_dir: str, dataset: str = DEFAULT_DATASET,
                       seed: int = DEFAULT_SEED, tag: str = DEFAULT_TAG) -> DataFrame:
    """Per output: smallest and largest value over predictions and targets of one dataset."""
    pvt = prediction_vs_target(spark, data_dir, seed, tag).filter(F.col("dataset") == dataset)
    return pvt.groupBy("k").agg(
        F.least(F.min("pred"), F.min("target")).alias("lo"),
        F.greatest(F.max("pred"), F.max("target")).alias("hi"),
    )


def _default_model_id(spark, data_dir) -> str | None:
    net = stored_network(spark, data_dir)
    return None if net is None else net.model_id


def forward_activations(spark: SparkSession, data_dir: str,
                        model_id: str | None = None) -> DataFrame:
    """Every layer's output vector (standardized units) for each valid unlabelled row."""
    model_id = model_id or _default_model_id(spark, data_dir)
    net = stored_network(spark, data_dir, model_id=model_id) if model_id else None
    if net is None:
        return spark.createDataFrame([], "row_id bigint, layer int, output array<double>")
    rows = blind_examples(spark, data_dir).filter("valid").select("row_id", "features")
    return layer_outputs(rows, net).select("row_id", "layer", "output")


def _first_layer_z(spark, data_dir, model_id):
    model_id = model_id or _default_model_id(spark, data_dir)
    net = stored_network(spark, data_dir, model_id=model_id) if model_id else None
    if net is None:
        return None, None
    sc = net.scaler
    mean = F.array(*[F.lit(float(v)) for v in sc.x_mean])
    std = F.array(*[F.lit(float(v)) for v in sc.x_std])
    x = feat.scale_array(F.col("features"), mean, std)
    rows = blind_examples(spark, data_dir).filter("valid")
    z = rows.select("row_id", F.posexplode(affine_expr(x, net.layers[0])).alias("unit", "z"))
    return z.select("row_id", F.col("unit").cast("int"), "z"), net


def dense_affine(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """``z = W[u][0] + sum_i W[u][i] x_i`` of a stored model's first layer over valid rows."""
    z, _ = _first_layer_z(spark, data_dir, model_id)
    if z is None:
        return spark.createDataFrame([], "row_id bigint, unit int, z double")
    return z


def dense_activate(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """The first layer's activation value and derivative per row and unit."""
    z, net = _first_layer_z(spark, data_dir, model_id)
    if z is None:
        return spark.createDataFrame([], "row_id bigint, unit int, value double, derivative double")
    value, deriv = acts.column_pair(net.activations[0], F.col("z"))
    return z.select("row_id", "unit", value.alias("value"), deriv.alias("derivative"))


def feature_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(row_id, k, x)`` for feature k = 1..12 of every unlabelled row."""
    blind = read_table(spark, data_dir, "blind_rows")
    ex = blind.select("row_id", F.posexplode(F.array(*FEATURES)).alias("_pos", "x"))
    return ex.select("row_id", (F.col("_pos") + 1).cast("int").alias("k"), "x")


def _activation(spark, data_dir, name, slope=1.0):
    v = feature_values(spark, data_dir)
    value, deriv = acts.column_pair(name, F.col("x"), slope)
    return v.select("row_id", "k", value.alias("value"), deriv.alias("derivative"))


def activation_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity and its derivative over every feature value of the unlabelled rows."""
    return _activation(spark, data_dir, "Id")


def activation_relu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectified linear activation and derivative over every feature value."""
    return _activation(spark, data_dir, "Relu")


def activation_sigmoid(spark: SparkSession, data_dir: str, slope: float = 1.0) -> DataFrame:
    """Logistic activation with slope and its derivative over every feature value."""
    return _activation(spark, data_dir, "Sigmoid", slope)


def activation_tanh(spark: SparkSession, data_dir: str, slope: float = 1.0) -> DataFrame:
    """Half-slope hyperbolic tangent and its derivative over every feature value."""
    return _activation(spark, data_dir, "Tanh", slope)


def softsign(z: np.ndarray) -> np.ndarray:
    return z / (1.0 + np.abs(z))


def softsign_derivative(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.abs(z)) ** 2


def apply_pair_udf(x, pair: acts.NumpyActivation):
    """Value and derivative of a NumPy activation pair as one Arrow-batched UDF."""
    @F.pandas_udf("value double, derivative double")
    def _pair(s: pd.Series) -> pd.DataFrame:
        # Arrow hands nulls to pandas as NaN, so null and NaN inputs both give nulls
        arr = s.to_numpy(dtype=np.float64, na_value=np.nan)
        missing = np.isnan(arr)
        with np.errstate(all="ignore"):
            value, deriv = pair.value(arr), pair.derivative(arr)
        return pd.DataFrame({
            "value": pd.Series(value).where(~missing, None),
            "derivative": pd.Series(deriv).where(~missing, None),
        })

    return _pair(x)


def activation_custom(spark: SparkSession, data_dir: str, name: str = "Softsign",
                      value=softsign, derivative=softsign_derivative) -> DataFrame:
    """A user-supplied activation pair over every feature value of the unlabelled rows.

    The pair is registered under ``name``, so the same NumPy functions can also be
    used as a layer activation by the trainer and the scoring kernels.
    """
    pair = acts._CUSTOM.get(name) or acts.register_activation(name, value, derivative)
    v = feature_values(spark, data_dir)
    out = v.select("row_id", "k", apply_pair_udf(F.col("x"), pair).alias("r"))
    return out.select("row_id", "k", "r.value", "r.derivative")


def threshold_classify(spark: SparkSession, data_dir: str, threshold: float = 0.0021,
                       positive: int = 1, negative: int = 0) -> DataFrame:
    """Labels from an inclusive threshold on a score (feature1 stands in as the score)."""
    blind = read_table(spark, data_dir, "blind_rows")
    return blind.select(
        "row_id", F.col("feature1").alias("score"),
        feat.threshold_classify(F.col("feature1"), threshold, positive, negative)
        .cast("int").alias("label"),
    )
