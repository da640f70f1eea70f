"""Table sinks with rerun-safe semantics.

* ``overwrite_partitions`` replaces only the partitions present in the new data
  (dynamic partition overwrite), so a rerun over the same input gives the same
  table and other partitions are left alone.
* ``append_new`` appends the rows whose key is not in the table yet (an anti join
  against what is stored), so appending the same rows again, or resuming after a
  stop, adds nothing.

Both commit through Spark's file commit protocol: a failed job leaves the table as
it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from neurospan.context import path_exists


def read_table_or_none(spark: SparkSession, path: str, schema: StructType | None = None):
    """The Parquet table at ``path``, or ``None`` when nothing was committed there."""
    if not path_exists(spark, path):
        return None
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if not df.columns:
            return None
        return df
    except Exception as exc:  # an empty folder cannot be read as Parquet
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "Unable to infer schema" in str(exc):
            return None
        raise


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = read_table_or_none(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def with_markers(df: DataFrame, source: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """``df`` with one row for each partition that ``source`` has, null in all other columns.

    Dynamic overwrite leaves a partition alone that gets no row. With its marker, a partition
    whose rows are all gone is replaced too. ``without_markers`` drops them after reading.
    """
    return df.unionByName(source.select(*partition_cols).distinct(), allowMissingColumns=True)


def without_markers(df: DataFrame, key_col: str) -> DataFrame:
    """Written rows without markers; ``key_col`` is never null in real ones."""
    return df.filter(df[key_col].isNotNull())


def spread_for_write(df: DataFrame, *order_cols: str) -> DataFrame:
    """Rows in ranges of ``order_cols``, in enough tasks to write many folders at the same time.

    Each task then writes a few folders, and a folder with many rows is shared by several tasks.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return df.repartitionByRange(tasks, *order_cols)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_new(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
) -> None:
    """Append rows of ``df`` whose key is not stored at ``path`` yet."""
    existing = read_table_or_none(spark, path, df.schema)
    new_rows = df
    if existing is not None:
        new_rows = df.join(existing.select(*key_cols).distinct(), list(key_cols), "left_anti")
    writer = new_rows.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
