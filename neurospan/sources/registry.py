"""The model registry: stored networks with their scalers.

``models``: ``model_id, seed, tag, n_inputs, widths, activations, weight_range,
x_mean, x_std, y_mean, y_std, saved_at`` (one row per saved model).
``layers``: ``model_id, layer, weights`` (one row per layer matrix, column 0 of a
unit's row its bias).

A ``(seed, tag)`` pair can be saved many times; the current model is the latest
``saved_at``, ties to the larger ``model_id``. A model is usable when its shapes
agree with what it declares; ``validate`` says which check fails first.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from neurospan.functions.activations import BUILTIN_ACTIVATIONS
from neurospan.functions.columns import is_finite
from neurospan.operators.network import Network, Scaler, layers_from_rows
from neurospan.sources.sinks import append_new, read_table_or_none

#: Activations that a module defines are stored as ``package.module:NAME``.
IMPORT_NAME = "^[A-Za-z_][A-Za-z0-9_.]*:[A-Za-z_][A-Za-z0-9_]*$"

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("seed", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("n_inputs", T.IntegerType()),
        T.StructField("widths", T.ArrayType(T.IntegerType())),
        T.StructField("activations", T.ArrayType(T.StringType())),
        T.StructField("weight_range", T.DoubleType()),
        T.StructField("x_mean", T.ArrayType(T.DoubleType())),
        T.StructField("x_std", T.ArrayType(T.DoubleType())),
        T.StructField("y_mean", T.ArrayType(T.DoubleType())),
        T.StructField("y_std", T.ArrayType(T.DoubleType())),
        T.StructField("saved_at", T.TimestampType()),
    ]
)
LAYER_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("seed", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)


def current_models(models: DataFrame) -> DataFrame:
    """One row per ``(seed, tag)``: the current model and how many versions exist."""
    cols = [c for c in models.columns if c not in ("seed", "tag")]
    return models.groupBy("seed", "tag").agg(
        F.max_by(F.struct(*cols), F.struct("saved_at", "model_id")).alias("m"),
        F.count(F.lit(1)).alias("versions"),
    ).select("seed", "tag", *[F.col(f"m.{c}").alias(c) for c in cols], "versions")


def _declared_inputs(n_inputs, widths, layer):
    return F.when(layer == 0, n_inputs).otherwise(F.get(widths, layer - 1))


def validate(models: DataFrame, layers: DataFrame) -> DataFrame:
    """Per model: ``valid``, the first failing check (``reason``) and declared ``n_params``.

    Checks in order: activations (one known name per layer), scaler (vector
    lengths), missing_layer (exactly layers 0..L-1 stored), shape (units and row
    lengths), value (every weight finite).
    """
    m = models.select("model_id", "seed", "tag", "n_inputs", "widths", "activations",
                      "x_mean", "x_std", "y_mean", "y_std")
    L = F.size("widths")
    out_w = F.get(F.col("widths"), L - 1)
    acts_ok = (F.size("activations") == L) & F.forall(
        "activations", lambda a: F.coalesce(a.isin(*BUILTIN_ACTIVATIONS) | a.rlike(IMPORT_NAME), F.lit(False))
    )
    scaler_ok = (
        (F.size("x_mean") == F.col("n_inputs")) & (F.size("x_std") == F.col("n_inputs"))
        & (F.size("y_mean") == out_w) & (F.size("y_std") == out_w)
    )
    n_params = F.aggregate(
        F.sequence(F.lit(0), L - 1),
        F.lit(0).cast("long"),
        lambda acc, l: acc + F.get(F.col("widths"), l).cast("long")
        * (_declared_inputs(F.col("n_inputs"), F.col("widths"), l) + 1),
    )
    m = m.withColumn("_acts_ok", F.coalesce(acts_ok, F.lit(False))).withColumn(
        "_scaler_ok", F.coalesce(scaler_ok, F.lit(False))
    ).withColumn("n_params", F.when(L > 0, n_params).otherwise(F.lit(0).cast("long")))

    stored = layers.select("model_id", "layer", "weights").dropDuplicates(["model_id", "layer"])
    stored = stored.select(
        "model_id",
        "layer",
        F.size("weights").alias("_rows"),
        F.transform("weights", lambda r: F.size(r)).alias("_lens"),
        F.forall("weights", lambda r: r.isNotNull() & F.forall(
            r, lambda v: F.coalesce(is_finite(v), F.lit(False)))).alias("_finite"),
    )
    expected = m.select(
        "model_id", "n_inputs", "widths", F.posexplode("widths").alias("layer", "units")
    ).select(
        "model_id", "layer", "units",
        _declared_inputs(F.col("n_inputs"), F.col("widths"), F.col("layer")).alias("inputs"),
    )
    per_layer = stored.join(expected, ["model_id", "layer"], "left").select(
        "model_id",
        F.col("units").isNotNull().alias("_expected"),
        ((F.col("_rows") == F.col("units"))
         & F.forall("_lens", lambda n: n == F.col("inputs") + 1)).alias("_shape_ok"),
        F.col("_finite"),
    )
    per_model = per_layer.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("_stored"),
        F.bool_and("_expected").alias("_all_expected"),
        F.bool_and(F.coalesce(F.col("_shape_ok"), F.lit(False))).alias("_shapes"),
        F.bool_and(F.coalesce(F.col("_finite"), F.lit(False))).alias("_values"),
    )
    j = m.join(per_model, "model_id", "left")
    layers_ok = (F.coalesce(F.col("_stored"), F.lit(0)) == L) & F.coalesce(
        F.col("_all_expected"), F.lit(False))
    reason = (
        F.when(~F.col("_acts_ok"), F.lit("activations"))
        .when(~F.col("_scaler_ok"), F.lit("scaler"))
        .when(~layers_ok, F.lit("missing_layer"))
        .when(~F.coalesce(F.col("_shapes"), F.lit(False)), F.lit("shape"))
        .when(~F.coalesce(F.col("_values"), F.lit(False)), F.lit("value"))
    )
    return j.select(
        "model_id", "seed", "tag", reason.isNull().alias("valid"), reason.alias("reason"),
        "n_params",
    )


def current_valid_models(models: DataFrame, layers: DataFrame) -> DataFrame:
    """Current model per (seed, tag) with its validity."""
    cur = current_models(models)
    v = validate(cur.drop("versions"), layers).select("model_id", "valid", "reason", "n_params")
    return cur.join(v, "model_id")


def load_network(models: DataFrame, layers: DataFrame, seed: int | None = None,
                 tag: str | None = None, model_id: str | None = None) -> Network | None:
    """The current valid model of ``(seed, tag)``, or the model ``model_id``, as a Network.

    Only the chosen model's parameter-sized rows are collected. ``None`` when the
    model is absent or invalid.
    """
    if model_id is None:
        cur = current_models(models.filter((F.col("seed") == seed) & (F.col("tag") == tag)))
        picked = cur.select("model_id").collect()
        if not picked:
            return None
        model_id = picked[0]["model_id"]
    m = models.filter(F.col("model_id") == model_id)
    lay = layers.filter(F.col("model_id") == model_id)
    check = validate(m, lay).collect()
    if not check or not check[0]["valid"]:
        return None
    row = m.collect()[0]
    layer_rows = lay.dropDuplicates(["model_id", "layer"]).collect()
    return Network(
        int(row["n_inputs"]),
        tuple(int(w) for w in row["widths"]),
        tuple(row["activations"]),
        layers_from_rows(layer_rows),
        Scaler.from_row(row),
        model_id,
        {"seed": row["seed"], "tag": row["tag"]},
    )


def load_networks(models: DataFrame, layers: DataFrame, seeds, tags) -> dict[tuple[int, str], Network]:
    """The current valid models of the given seeds and tags, by seed and tag.

    Only these models' parameter-sized rows are collected.
    """
    asked = models.filter(F.col("seed").isin(list(seeds)) & F.col("tag").isin(list(tags)))
    own = layers.join(F.broadcast(asked.select("model_id").distinct()), "model_id", "left_semi")
    rows = current_valid_models(asked, own).filter("valid").collect()
    weights: dict = {r["model_id"]: [] for r in rows}
    for row in own.filter(F.col("model_id").isin(list(weights))).dropDuplicates(["model_id", "layer"]).collect():
        weights[row["model_id"]].append(row)
    return {
        (r["seed"], r["tag"]): Network(
            r["n_inputs"], tuple(r["widths"]), tuple(r["activations"]), layers_from_rows(weights[r["model_id"]]),
            Scaler.from_row(r), r["model_id"], {"seed": r["seed"], "tag": r["tag"]})
        for r in rows
    }


def model_rows(spark: SparkSession, entries) -> tuple[DataFrame, DataFrame]:
    """Registry rows for trained networks.

    ``entries`` are ``(model_id, seed, tag, network, weight_range)``.
    """
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    mrows, lrows = [], []
    for model_id, seed, tag, net, weight_range in entries:
        sc = net.scaler
        n_out = net.n_outputs
        x_mean = sc.x_mean.tolist() if sc is not None else [0.0] * net.n_inputs
        x_std = sc.x_std.tolist() if sc is not None else [1.0] * net.n_inputs
        y_mean = sc.y_mean.tolist() if sc is not None else [0.0] * n_out
        y_std = sc.y_std.tolist() if sc is not None else [1.0] * n_out
        mrows.append((model_id, int(seed), tag, int(net.n_inputs), [int(w) for w in net.widths],
                      list(net.activations), float(weight_range), x_mean, x_std, y_mean, y_std,
                      now))
        for layer, w in enumerate(net.layers):
            lrows.append((model_id, layer, np.asarray(w, dtype=np.float64).tolist(), int(seed),
                          tag))
    return spark.createDataFrame(mrows, MODEL_SCHEMA), spark.createDataFrame(lrows, LAYER_SCHEMA)


def save_models(spark: SparkSession, registry_dir: str, entries) -> None:
    """Append trained networks to the registry, partitioned by seed and tag.

    Each save is a version of its own, with the time of saving in its id; the latest
    ``saved_at`` of a seed and tag is current.
    """
    saved = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    models, layers = model_rows(spark, [(f"{e[0]}@{saved}", *e[1:]) for e in entries])
    for rows, name, key in ((models, "models", ["model_id"]), (layers, "layers", ["model_id", "layer"])):
        append_new(spark, with_tag_key(rows), f"{registry_dir}/{name}", key, ["seed", "tag_key"])


def with_tag_key(df: DataFrame) -> DataFrame:
    """Add ``tag_key`` to partition by: an empty tag can't name a folder, and would read as null."""
    return df.withColumn("tag_key", F.concat(F.lit("tag-"), F.col("tag")))


def read_registry(spark: SparkSession, registry_dir: str):
    """Stored models and layers, or None for a table that nothing was saved to."""
    return tuple(read_table_or_none(spark, f"{registry_dir}/{t}") for t in ("models", "layers"))


def save_dataset_models(spark: SparkSession, registry_dir: str, models: DataFrame) -> None:
    """Append one network per dataset, straight from the tasks that trained them.

    ``models`` has ``dataset`` and any columns that describe its network. Each save is a version of
    its own; the latest one of a dataset is current.
    """
    models.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(f"{registry_dir}/dataset_models")


def current_dataset_models(spark: SparkSession, registry_dir: str) -> DataFrame:
    """The current network of each dataset."""
    stored = spark.read.parquet(f"{registry_dir}/dataset_models")
    return stored.groupBy("dataset").agg(F.max_by(F.struct("*"), "saved_at").alias("m")).select("m.*")
