"""Values of single preparation and scoring steps on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from neurospan.operators import features as feat
from neurospan.operators import metrics
from neurospan.plans import concepts, curation


def test_rows_of_groups_without_a_scaler_are_kept(spark):
    examples = spark.createDataFrame(
        [("a", [1.0], [10.0]), ("a", [3.0], [30.0]), ("b", [5.0], [50.0])], "dataset string, features array<double>, target array<double>")
    scaler = feat.fit_scaler(examples.where("dataset = 'a'"), ["dataset"], 1, 1)
    scaled = feat.standardize(examples, scaler, ["dataset"])
    half = 2**-0.5
    assert sorted((r.dataset, *r.features, *r.target) for r in scaled.collect()) == [
        ("a", pytest.approx(-half), pytest.approx(-half)), ("a", pytest.approx(half), pytest.approx(half)), ("b", 5.0, 50.0)]
    back = feat.destandardize(scaled.drop("x_mean", "x_std", "y_mean", "y_std"), scaler, ["dataset"])
    assert sorted(r.target[0] for r in back.collect()) == pytest.approx([10.0, 30.0, 50.0])


@pytest.mark.parametrize("job", [curation.standardize, curation.destandardize])
def test_every_curated_row_is_standardized(spark, data_root, job):
    assert job(spark, f"{data_root}/odd").count() == curation.curated_rows(spark, f"{data_root}/odd").count()


def test_splits_and_refit_sets(spark):
    rows = spark.createDataFrame([("a", i) for i in range(7)] + [("b", 5)], "dataset string, datanumber long")
    split = feat.holdout_split(rows)
    assert sorted((r.dataset, r.datanumber, r.split) for r in split.collect()) == [
        ("a", 0, "train"), ("a", 1, "train"), ("a", 2, "train"), ("a", 3, "validation"), ("a", 4, "test"), ("a", 5, "test"),
        ("a", 6, "test"), ("b", 5, "test")]
    sets = {(r.set, r.dataset): r.n for r in feat.union_splits(split).groupBy("set", "dataset").agg(F.count("*").alias("n")).collect()}
    assert sets == {("fit", "a"): 4, ("all", "a"): 7, ("all", "b"): 1}


def test_labels_and_errors(spark):
    rows = spark.createDataFrame([("g", 1.0, 0.5), ("g", 0.0, 0.5), ("g", 0.0, 0.49), ("h", 1.0, 0.1)], "k string, label double, score double")
    labels = rows.select(feat.threshold_classify(F.col("score"), 0.5, 1, -1).alias("c")).collect()
    assert [r.c for r in labels] == [1, 1, -1, -1]
    assert {r[0]: r[-1] for r in metrics.zero_one_loss(rows, ["k"], "label", "score").collect()} == {"g": 1.0, "h": 1.0}
    assert {r[0]: r[-1] for r in metrics.accuracy(rows, ["k"], "label", "score").collect()} == {"g": pytest.approx(2 / 3), "h": 0.0}
    pairs = spark.createDataFrame([("g", [3.0, 4.0], [0.0, 0.0]), ("g", [0.0, 0.0], [0.0, 1.0])], "k string, pred array<double>, target array<double>")
    error, = metrics.regression_errors(pairs, ["k"]).collect()
    assert (error["n"], error["mse"], error["mee"]) == (2, 13.0, 3.0)


def test_label_audit(spark):
    def line(concept, kind, value, target):
        return (concept, kind, target, *[value] * 6)

    lines = [line(1, "train", 1, 0)] * 3 + [line(1, "train", 1, 1), line(1, "train", 2, 1), line(1, "test", 2, 0), line(1, "test", 3, 1),
                                            line(2, "test", 1, 1)]
    columns = ", ".join(f"feature{i} int" for i in range(1, 7))
    found = concepts.audit_labels(spark.createDataFrame(lines, f"concept int, file_kind string, target int, {columns}"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "test", 2, 2, 0, 1.0, 0.5), (1, "train", 5, 2, 1, 0.8, 0.2), (2, "test", 1, 1, 0, 1.0, 0.0)]
