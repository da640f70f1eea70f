"""Curation of uploaded labelled rows.

Uploads repeat rows (exact copies share a ``row_id``) and re-deliver corrected
rows (same ``(dataset, datanumber)``, new ``row_id``, later ``loaded_at``). The
current row of a key is the one loaded last, ties to the larger ``row_id``; it is
kept when its twelve features and three targets are all finite, otherwise the key
is quarantined, even if an older version was valid.

The current row is picked with one hash aggregation on the fine-grained key
``(dataset, datanumber)`` (``max_by`` with partial aggregation), so a dataset that
holds a large share of the rows spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurospan.functions.columns import all_finite, is_finite, names_where

FEATURES = [f"feature{i}" for i in range(1, 13)]
TARGETS = ["target_x", "target_y", "target_z"]
VALUE_COLUMNS = FEATURES + TARGETS


def current_rows(raw: DataFrame) -> DataFrame:
    """One row per ``(dataset, datanumber)``: the latest delivery."""
    payload = ["row_id", *VALUE_COLUMNS, "loaded_at"]
    return (
        raw.groupBy("dataset", "datanumber")
        .agg(
            F.max_by(F.struct(*payload), F.struct("loaded_at", "row_id")).alias("r")
        )
        .select("dataset", "datanumber", *[F.col(f"r.{c}").alias(c) for c in payload])
    )


def _valid(df: DataFrame):
    return all_finite([F.col(c) for c in VALUE_COLUMNS])


def curate(raw: DataFrame) -> DataFrame:
    """Curated examples: ``dataset, datanumber, row_id, features, target, loaded_at``."""
    return valid_examples(current_rows(raw))


def valid_examples(cur: DataFrame) -> DataFrame:
    """Curated examples from the current rows (see ``current_rows``)."""
    return cur.filter(_valid(cur)).select(
        "dataset",
        "datanumber",
        "row_id",
        F.array(*FEATURES).alias("features"),
        F.array(*TARGETS).alias("target"),
        "loaded_at",
    )


def rejects(raw: DataFrame) -> DataFrame:
    """Current rows that fail validation, with reason and offending columns."""
    return invalid_rows(current_rows(raw))


def invalid_rows(cur: DataFrame) -> DataFrame:
    """Rejects among the current rows (see ``current_rows``)."""
    null_conds = [F.col(c).isNull() for c in VALUE_COLUMNS]
    any_null = F.exists(F.array(*null_conds), lambda b: b)
    nonfinite_conds = [F.col(c).isNotNull() & ~is_finite(F.col(c)) for c in VALUE_COLUMNS]
    return (
        cur.filter(~_valid(cur))
        .select(
            "row_id",
            "dataset",
            "datanumber",
            F.when(any_null, F.lit("null")).otherwise(F.lit("non_finite")).alias("reason"),
            F.when(any_null, names_where(VALUE_COLUMNS, null_conds))
            .otherwise(names_where(VALUE_COLUMNS, nonfinite_conds))
            .alias("bad_columns"),
        )
    )


def profile(raw: DataFrame) -> DataFrame:
    """Per dataset: rows, repeats, corrections, curated and rejected keys, nulls, load span."""
    per_id = raw.groupBy("dataset", "datanumber", "row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct(*VALUE_COLUMNS, "loaded_at")).alias("v"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    null_cells = sum(F.col(f"v.{c}").isNull().cast("long") for c in VALUE_COLUMNS)
    valid = all_finite([F.col(f"v.{c}") for c in VALUE_COLUMNS])
    per_key = per_id.groupBy("dataset", "datanumber").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("ids"),
        F.sum(null_cells).alias("null_cells"),
        F.max_by(valid, F.struct(F.col("v.loaded_at"), F.col("row_id"))).alias("current_valid"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    return per_key.groupBy("dataset").agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        (F.sum("rows") - F.sum("ids")).cast("long").alias("repeats"),
        F.sum((F.col("ids") > 1).cast("long")).alias("corrected_keys"),
        F.sum(F.col("current_valid").cast("long")).alias("curated"),
        F.sum((~F.col("current_valid")).cast("long")).alias("rejected"),
        F.sum("null_cells").cast("long").alias("null_cells"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
