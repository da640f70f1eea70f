"""Following per-epoch training metrics as a stream.

The metric feed is read with the file stream source. State is kept per run with
``applyInPandasWithState``: the (epoch, split) pairs seen so far and their MSE,
so a redelivered row is counted once however late it comes, and the summary of
a run (latest training epoch, training and validation MSE at that epoch, rows
seen) is emitted whenever the run receives rows. Late rows count as if on time,
so there is no watermark; a run's state is bounded by its epochs.

Summaries go to a table through ``foreachBatch``; rows are keyed by
``(batch_id, run_id)`` and appended only once, so a micro-batch replayed after a
failure does not double count. The stream's checkpoint lives in the shared
checkpoint folder: a restart resumes from it and reads only new files.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from neurospan.context import table_path
from neurospan.sources.sinks import append_new, read_table_or_none

SUMMARY_SCHEMA = "run_id string, last_epoch int, training_mse double, validation_mse double, rows long"
# pandas output turns NaN into null, so NaN errors travel as flags and are restored
_EMIT_SCHEMA = ("run_id string, last_epoch int, training_mse double, validation_mse double, "
                "rows long, training_nan boolean, validation_nan boolean")
STATE_SCHEMA = "epochs array<int>, splits array<string>, mses array<double>"


# DuckDB statement of the final stream result over the whole table, used by the tests.
STREAM_EPOCH_METRICS_SQL = """
WITH d AS (
    SELECT run_id, epoch, split, any_value(mse) AS mse
    FROM epoch_metrics GROUP BY run_id, epoch, split
), l AS (
    SELECT run_id, max(epoch) FILTER (WHERE split = 'training') AS last_epoch,
           count(*) AS n
    FROM d GROUP BY run_id
)
SELECT l.run_id, CAST(l.last_epoch AS INTEGER) AS last_epoch, t.mse AS training_mse,
       v.mse AS validation_mse, CAST(l.n AS BIGINT) AS rows
FROM l
LEFT JOIN d t ON t.run_id = l.run_id AND t.epoch = l.last_epoch AND t.split = 'training'
LEFT JOIN d v ON v.run_id = l.run_id AND v.epoch = l.last_epoch AND v.split = 'validation'
"""


def _summarize(key, pdfs, state):
    if state.exists:
        epochs, splits, mses = state.get
        seen = {(int(e), s): m for e, s, m in zip(epochs, splits, mses)}
    else:
        seen = {}
    for pdf in pdfs:
        for e, s, m in zip(pdf["epoch"].to_numpy(), pdf["split"].to_numpy(), pdf["mse"].to_numpy()):
            seen.setdefault((int(e), s), float(m) if m is not None else np.nan)
    keys = list(seen)
    state.update(([k[0] for k in keys], [k[1] for k in keys], [seen[k] for k in keys]))
    train_epochs = [e for e, s in keys if s == "training"]
    last = max(train_epochs) if train_epochs else None
    tr = seen.get((last, "training")) if last is not None else None
    va = seen.get((last, "validation")) if last is not None else None
    yield pd.DataFrame(
        {
            "run_id": [key[0]],
            "last_epoch": pd.array([last], dtype="Int32"),
            "training_mse": [tr],
            "validation_mse": [va],
            "rows": [len(keys)],
            "training_nan": [tr is not None and bool(np.isnan(tr))],
            "validation_nan": [va is not None and bool(np.isnan(va))],
        }
    )


def metric_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stream over a metric table: a folder of Parquet files, or one Parquet file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 100)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_dir(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def run_summaries(stream: DataFrame) -> DataFrame:
    return stream.select("run_id", "epoch", "split", "mse").groupBy("run_id").applyInPandasWithState(
        _summarize, _EMIT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    ).select(
        "run_id", "last_epoch",
        F.when(F.col("training_nan"), F.lit(float("nan"))).otherwise(F.col("training_mse"))
        .alias("training_mse"),
        F.when(F.col("validation_nan"), F.lit(float("nan"))).otherwise(F.col("validation_mse"))
        .alias("validation_mse"),
        "rows",
    )


def follow_metrics(spark: SparkSession, source_path: str, table: str, checkpoint: str) -> None:
    """Process every available metric file into the summary table, then stop."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        append_new(spark, rows, table, ["batch_id", "run_id"])

    query = (
        run_summaries(metric_stream(spark, source_path))
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """The summary of each run from its latest micro-batch."""
    return summaries.groupBy("run_id").agg(
        F.max_by(F.struct("last_epoch", "training_mse", "validation_mse", "rows"),
                 "batch_id").alias("s")
    ).select("run_id", "s.last_epoch", "s.training_mse", "s.validation_mse", "s.rows")


def stream_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's latest epoch and errors after following the metric feed as a stream."""
    source = f"{data_dir.rstrip('/')}/epoch_metrics.parquet"
    table = table_path(spark, data_dir, "stream/run_summaries")
    checkpoint = table_path(spark, data_dir, "stream/checkpoint")
    follow_metrics(spark, source, table, checkpoint)
    stored = read_table_or_none(spark, table)
    if stored is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return latest_summaries(stored).withColumn("rows", F.col("rows").cast("long"))
