"""Jobs that curate uploaded rows and prepare examples.

Every job takes the session and the folder holding the input tables, and returns
a DataFrame. Jobs that keep tables write them to the folder's warehouse namespace
(see ``neurospan.context``).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurospan.context import read_table, table_path
from neurospan.functions.columns import all_finite
from neurospan.operators import features as feat
from neurospan.sources import labelled
from neurospan.sources.sinks import overwrite_partitions, spread_for_write, with_markers, without_markers

N_FEATURES = 12
N_TARGETS = 3

# DuckDB statements of the same results over the input tables, used as test oracles.
CURRENT_LABELLED_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM labelled_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset, datanumber
                                   ORDER BY loaded_at DESC, row_id DESC) AS r FROM d)
SELECT * EXCLUDE (r) FROM r WHERE r = 1
"""

_VALUE_COLUMNS_SQL = ("feature1, feature2, feature3, feature4, feature5, feature6, feature7, "
                      "feature8, feature9, feature10, feature11, feature12, "
                      "target_x, target_y, target_z")

CURATED_ROWS_SQL = f"""
SELECT * FROM ({CURRENT_LABELLED_ROWS_SQL}) c
WHERE list_bool_and(list_transform([{_VALUE_COLUMNS_SQL}],
                                   lambda v: coalesce(isfinite(v), false)))
"""

HOLDOUT_SPLIT_SQL = f"""
WITH c AS ({CURATED_ROWS_SQL}),
r AS (SELECT dataset, datanumber,
             row_number() OVER (PARTITION BY dataset ORDER BY datanumber) - 1 AS rank,
             count(*) OVER (PARTITION BY dataset) AS n FROM c)
SELECT dataset, datanumber,
       CASE WHEN rank < floor(0.5 * n) THEN 'train'
            WHEN rank < floor(0.5 * n) + floor(0.25 * n) THEN 'validation'
            ELSE 'test' END AS split
FROM r
"""

LABELLED_ROW_REJECTS_SQL = f"""
WITH c AS ({CURRENT_LABELLED_ROWS_SQL}),
v AS (SELECT row_id, dataset, datanumber,
             list_zip(['feature1', 'feature2', 'feature3', 'feature4', 'feature5', 'feature6',
                       'feature7', 'feature8', 'feature9', 'feature10', 'feature11',
                       'feature12', 'target_x', 'target_y', 'target_z'],
                      [{_VALUE_COLUMNS_SQL}]) AS cells
      FROM c),
b AS (SELECT row_id, dataset, datanumber,
             list_transform(list_filter(cells, lambda x: x[2] IS NULL), lambda x: x[1]) AS nulls,
             list_transform(list_filter(cells, lambda x: x[2] IS NOT NULL AND NOT isfinite(x[2])),
                            lambda x: x[1]) AS non_finite
      FROM v)
SELECT row_id, dataset, datanumber,
       CASE WHEN len(nulls) > 0 THEN 'null' ELSE 'non_finite' END AS reason,
       CASE WHEN len(nulls) > 0 THEN nulls ELSE non_finite END AS bad_columns
FROM b WHERE len(nulls) > 0 OR len(non_finite) > 0
"""

DATASET_PROFILE_SQL = f"""
WITH ids AS (SELECT DISTINCT * FROM labelled_rows),
cells AS (SELECT dataset, sum(15 - list_count([{_VALUE_COLUMNS_SQL}])) AS null_cells
          FROM ids GROUP BY dataset),
keys AS (SELECT dataset, datanumber FROM ids GROUP BY dataset, datanumber
         HAVING count(DISTINCT row_id) > 1),
cur AS (SELECT dataset, count(*) AS curated FROM ({CURATED_ROWS_SQL}) GROUP BY dataset),
nkeys AS (SELECT dataset, count(DISTINCT datanumber) AS n_keys FROM labelled_rows
          GROUP BY dataset),
raw AS (SELECT dataset, count(*) AS raw_rows, count(*) - count(DISTINCT row_id) AS repeats,
               min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
        FROM labelled_rows GROUP BY dataset)
SELECT r.dataset, r.raw_rows, r.repeats,
       (SELECT count(*) FROM keys k WHERE k.dataset = r.dataset) AS corrected_keys,
       coalesce(c.curated, 0) AS curated,
       n.n_keys - coalesce(c.curated, 0) AS rejected,
       coalesce(x.null_cells, 0) AS null_cells,
       r.first_loaded, r.last_loaded
FROM raw r JOIN nkeys n USING (dataset)
LEFT JOIN cur c USING (dataset) LEFT JOIN cells x USING (dataset)
"""


def curated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, valid labelled rows (not written anywhere)."""
    return labelled.curate(read_table(spark, data_dir, "labelled_rows"))


def split_rows(spark: SparkSession, data_dir: str, p: float = 0.5, q: float = 0.25) -> DataFrame:
    return feat.holdout_split(curated_rows(spark, data_dir), p, q)


def ingest_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate labelled uploads into the curated table and quarantine the rest.

    Only the datasets present in the input are overwritten (dynamic partition
    overwrite), so a rerun, or a resumed run after a stop, gives the same tables.
    The latest delivery of each key is found once, kept (memory, then disk) for
    both writes, and released afterwards; a lost block is recomputed from the scan.
    Both tables are range-partitioned by ``(dataset, datanumber)`` before the write,
    so each task writes a few datasets in row order instead of a small file for
    every dataset, and a dataset holding a large share of the rows is split over
    several tasks.
    """
    raw = read_table(spark, data_dir, "labelled_rows")
    curated_path = table_path(spark, data_dir, "curated_examples")
    quarantine_path = table_path(spark, data_dir, "labelled_quarantine")
    current = labelled.current_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        curated = labelled.valid_examples(current)
        for rows, path in ((curated, curated_path),
                           (labelled.invalid_rows(current), quarantine_path)):
            marked = with_markers(rows, current, ["dataset"])
            overwrite_partitions(spread_for_write(marked, "dataset", "datanumber"), path, ["dataset"])
    finally:
        current.unpersist()
    # the datasets of this input, broadcast: a semi join on the partition column then
    # prunes the stored partitions instead of shuffling the table on a skewed key
    datasets = feat.bounded_broadcast(raw.select("dataset").distinct())
    stored = spark.read.schema(curated.schema).parquet(curated_path)
    return without_markers(stored, "row_id").join(datasets, "dataset", "left_semi").select(
        "dataset", "datanumber", "row_id", "features", "target", "loaded_at"
    )


def labelled_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current labelled rows that fail validation, with reason and bad columns."""
    return labelled.rejects(read_table(spark, data_dir, "labelled_rows"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: rows, repeats, corrections, curated/rejected keys, null cells, load span."""
    return labelled.profile(read_table(spark, data_dir, "labelled_rows"))


def ingest_blind_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble unlabelled rows for scoring and flag the ones that cannot be scored.

    Writes the scoring input table partitioned by dataset.
    """
    blind = read_table(spark, data_dir, "blind_rows")
    out = blind.select(
        "row_id",
        "dataset",
        "datanumber",
        F.array(*labelled.FEATURES).alias("features"),
        all_finite([F.col(c) for c in labelled.FEATURES]).alias("valid"),
    )
    path = table_path(spark, data_dir, "scoring_input")
    overwrite_partitions(spread_for_write(out, "dataset", "datanumber"), path, ["dataset"])
    datasets = feat.bounded_broadcast(blind.select("dataset").distinct())
    return spark.read.schema(out.schema).parquet(path).join(datasets, "dataset", "left_semi").select(
        "row_id", "dataset", "datanumber", "features", "valid"
    )


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples with a feature array and a target array per curated row."""
    return feat.assemble_examples(curated_rows(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test by row order within each dataset (50/25/25)."""
    return feat.holdout_split(curated_rows(spark, data_dir).select("dataset", "datanumber"))


def training_scaler(split_df: DataFrame) -> DataFrame:
    return feat.fit_scaler(
        split_df.filter(F.col("split") == feat.TRAIN), ["dataset"], N_FEATURES, N_TARGETS
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of every feature and target over each training split."""
    return training_scaler(split_rows(spark, data_dir)).select(
        "dataset", F.col("n").cast("long").alias("n"), "x_mean", "x_std", "y_mean", "y_std"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated example standardized with its dataset's training scaler.

    A dataset with a single row has no training rows; its row keeps its values.
    """
    split = split_rows(spark, data_dir)
    scaler = training_scaler(split)
    return feat.standardize(split, scaler, ["dataset"]).select(
        "dataset", "datanumber", "split", "features", "target"
    )


def destandardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized targets mapped back to target units (equals the original targets)."""
    split = split_rows(spark, data_dir)
    scaler = training_scaler(split)
    std = feat.standardize(split, scaler, ["dataset"]).select(
        "dataset", "datanumber", "target", "y_mean", "y_std"
    )
    return std.select(
        "dataset",
        "datanumber",
        feat.unscale_array(F.col("target"), F.col("y_mean"), F.col("y_std")).alias("target"),
    )


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit sets: 'fit' (train + validation) and 'all' (every row)."""
    keys = curated_rows(spark, data_dir).select("dataset", "datanumber")
    return feat.union_splits(feat.holdout_split(keys)).select("set", "dataset", "datanumber")


def compare_inputs(known: DataFrame, new: DataFrame) -> DataFrame:
    """Per dataset and feature, how far new values lie from known ones.

    ``known`` has ``dataset`` and ``features``, an array of finite numbers; ``new`` has
    ``dataset`` and one column per feature. ``shift`` is the difference of means in sample
    deviations of the known values; ``outside`` is the share of usable new values beyond the
    known range. Each side is one aggregation; no row is repeated per feature before it.
    """
    numbers = range(1, len(labelled.FEATURES) + 1)

    def long(per_dataset: DataFrame) -> DataFrame:
        return per_dataset.select("dataset", F.explode(F.array(*[
            F.struct(F.lit(k).alias("k"), F.col(f"f{k}").alias("s"))
            for k in numbers])).alias("x")).select("dataset", "x.k", "x.s.*")

    was = long(known.groupBy("dataset").agg(*[
        F.struct(F.count(v).alias("known"), F.mean(v).alias("mean"), F.stddev_samp(v).alias("deviation"),
                 F.min(v).alias("low"), F.max(v).alias("high")).alias(f"f{k}")
        for k in numbers for v in [F.get("features", F.lit(k - 1))]]))
    limits = feat.bounded_broadcast(was.groupBy("dataset").agg(
        F.map_from_entries(F.collect_list(F.struct("k", F.struct("low", "high")))).alias("_range")))
    beside = new.join(limits, "dataset", "left")
    is_now = long(beside.groupBy("dataset").agg(*[
        F.struct(F.count(v).alias("usable"), F.count(F.when(v.isNull(), 1)).alias("unusable"),
                 F.mean(v).alias("new_mean"),
                 F.count(F.when((v < r["low"]) | (v > r["high"]), 1)).alias("beyond")).alias(f"f{k}")
        for k in numbers
        for c in [F.col(f"feature{k}")]
        for v in [F.when(all_finite([c]), c)]
        for r in [F.col("_range")[k]]]))
    both = is_now.join(was, ["dataset", "k"], "left")
    usable = F.nullif(F.col("usable"), F.lit(0))
    return both.select(
        "dataset", "k", F.coalesce("known", F.lit(0)).cast("long").alias("known"), "usable", "unusable",
        F.when(F.col("low") < F.col("high"), (F.col("new_mean") - F.col("mean")) / F.col("deviation"))
        .alias("shift"),
        F.when(F.col("known") > 0, F.col("beyond") / usable).alias("outside"),
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dataset's unlabelled rows with its curated rows, feature by feature."""
    known = curated_rows(spark, data_dir).select("dataset", "features")
    return compare_inputs(known, read_table(spark, data_dir, "blind_rows"))
