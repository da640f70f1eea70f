"""Jobs over the model registry: current versions, validation, inventory, edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurospan.context import read_table, table_path
from neurospan.operators.network import network_long_weights
from neurospan.sources import registry
from neurospan.sources.sinks import overwrite_partitions, spread_for_write


def _models(spark, data_dir):
    return read_table(spark, data_dir, "model_registry")


def _layers(spark, data_dir):
    return read_table(spark, data_dir, "model_layers")


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current model per (seed, tag), with the number of saved versions.

    The current models and their layers are upserted into the registry tables,
    partitioned by seed and tag: each (seed, tag) partition is replaced as a whole,
    so a rerun gives the same tables. Each folder takes time to write, however small it
    is, so the folders are shared out over many tasks.
    """
    cur = registry.current_models(_models(spark, data_dir))
    reg_dir = table_path(spark, data_dir, "current_registry")
    folder = ["seed", "tag_key"]
    overwrite_partitions(spread_for_write(registry.with_tag_key(cur), *folder), f"{reg_dir}/models", folder)
    layers = registry.with_tag_key(
        _layers(spark, data_dir).join(cur.select("model_id", "seed", "tag"), "model_id")
    )
    key = [*folder, "model_id", "layer"]  # in ranges of it, repeats are dropped without another shuffle
    overwrite_partitions(spread_for_write(layers, *key).dropDuplicates(key), f"{reg_dir}/layers", folder)
    return cur.select("seed", "tag", "model_id", "saved_at", "versions")


def load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored models match their declared shapes and can score rows."""
    return registry.validate(_models(spark, data_dir), _layers(spark, data_dir))


def model_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid models per architecture: counts, seeds, parameters, last save."""
    cur = registry.current_valid_models(_models(spark, data_dir), _layers(spark, data_dir))
    return cur.filter("valid").groupBy("widths", "activations").agg(
        F.count(F.lit(1)).alias("models"),
        F.countDistinct("seed").alias("seeds"),
        F.max("n_params").alias("n_params"),
        F.max("saved_at").alias("last_saved"),
    )


def weight_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted edge per connection and bias of every valid stored network."""
    valid = load_models(spark, data_dir).filter("valid").select("model_id")
    layers = _layers(spark, data_dir).dropDuplicates(["model_id", "layer"]).join(
        valid, "model_id", "left_semi"
    )
    w = F.col("weight")
    return network_long_weights(layers).select(
        "model_id",
        F.col("layer").cast("int"),
        F.col("unit").cast("int"),
        F.col("input").cast("int"),
        "weight",
        F.when(w > 0, F.lit("positive")).when(w < 0, F.lit("negative"))
        .otherwise(F.lit("zero")).alias("sign"),
        (F.abs(w) / F.lit(2.0)).alias("strength"),
    )
