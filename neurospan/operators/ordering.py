"""Global positions without a single-partition window.

``global_rank`` numbers rows 1, 2, ... in a total order. Rows are range
partitioned and sorted within partitions, tagged with their partition and a
monotonically increasing id, and the tagging is fixed with a reliable checkpoint.
Per-partition counts form a table with one row per partition; their running sum
gives each partition's offset. Only that small table is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neurospan.context import checkpoint_dir


def global_rank(df: DataFrame, order_cols: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` (1-based) in the order of ``order_cols``, which must be a total order."""
    checkpoint_dir(df.sparkSession)
    cols = list(order_cols)
    tagged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0")
    )
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_c").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    # one row per partition: a size bounded by the partition count
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("long"))
        .drop("_pid", "_mid", "_m0", "_c", "_off")
    )
