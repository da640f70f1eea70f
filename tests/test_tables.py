"""Log parsing, written tables and summaries on small rows with known results."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pytest

from neurospan.operators import features
from neurospan.operators.arrow import list_column_to_matrix
from neurospan.operators.network import Network, Scaler
from neurospan.plans import concepts, curation, runs, scoring
from neurospan.sources.registry import read_registry, save_models

LOG = "line_uid long, log_file string, kind string, line_no int, text string"


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def _search_lines(*texts):
    return [(i, "logs/search_1_coarse.txt", "search", i, t) for i, t in enumerate(texts)]


def test_a_correction_that_fails_validation_removes_the_curated_row(spark, tmp_path):
    names = [f"feature{i}" for i in range(1, 13)] + ["target_x", "target_y", "target_z"]
    schema = ("row_id long, dataset string, datanumber long, " + ", ".join(f"{n} double" for n in names)
              + ", loaded_at timestamp, source_file string")
    day = dt.datetime(2024, 1, 1)
    good = (1, "only", 1, *[1.0] * 15, day, "f")
    bad = (2, "only", 1, None, *[1.0] * 14, day + dt.timedelta(days=1), "f")
    _write(spark, [good], schema, str(tmp_path), "labelled_rows")
    assert curation.ingest_labelled_rows(spark, str(tmp_path)).count() == 1
    _write(spark, [good, bad], schema, str(tmp_path), "labelled_rows")
    assert curation.ingest_labelled_rows(spark, str(tmp_path)).count() == 0


def test_saved_models_keep_versions_and_empty_tags(spark, tmp_path):
    folder = str(tmp_path / "registry")
    for weight_range in (0.5, 0.7):
        save_models(spark, folder, [("m", 1, "", Network.initial(1, 2, (1,), ("Id",), weight_range), weight_range)])
    models, layers = read_registry(spark, folder)
    rows = models.orderBy("saved_at").collect()
    assert [(r.tag, r.weight_range) for r in rows] == [("", 0.5), ("", 0.7)]
    assert layers.join(models.select("model_id"), "model_id").count() == 2


def test_matrix_of_a_column_with_nulls():
    column = pa.array([[1.0, 2.0], None, [3.0, None], [4.0], [float("inf"), 1.0], [5.0, 6.0]], pa.list_(pa.float64()))
    matrix, valid = list_column_to_matrix(column, 2)
    assert valid.tolist() == [True, False, False, False, False, True]
    np.testing.assert_array_equal(matrix[valid], [[1.0, 2.0], [5.0, 6.0]])
    assert not matrix[~valid].any()


def test_curve_summary_and_missing_errors(spark):
    nan = float("nan")
    rows = [("a", 0, "training", 5.0), ("a", 0, "validation", 4.0), ("a", 1, "training", 2.0), ("a", 1, "validation", 4.0),
            ("a", 2, "training", nan), ("b", 0, "validation", None)]
    got = runs.summarize_curves(spark.createDataFrame(rows, "run_id string, epoch int, split string, task_metric double"))
    assert sorted(map(tuple, got.collect())) == [("a", 0, 4.0, 2, None, None, None), ("b", None, None, 0, None, None, None)]


def test_effects_of_settings_count_failed_runs_and_wins(spark):
    configs = spark.createDataFrame([("r1", "s", [5, 3], 0.1, 0.0, 0.5), ("r2", "s", [5, 3], 0.2, 0.0, 0.5)],
                                    "run_id string, stage string, widths array<int>, eta double, decay double, momentum double")
    errors = spark.createDataFrame([("r1", 2.0), ("r2", float("inf"))], "run_id string, validation_error double")
    got = runs.effects_of_settings(configs, errors, errors.filter("run_id = 'r1'")).collect()
    rows = {(r.parameter, r.value): tuple(r)[3:] for r in got}
    assert rows[("width", 5.0)] == (2, 1, 2.0, 2.0, 1)
    assert rows[("eta", 0.2)] == (1, 1, None, None, 0)


def test_input_shift_and_share_outside_the_known_range(spark):
    known = spark.createDataFrame([("d", [float(v)] * 12) for v in (0, 2)], "dataset string, features array<double>")
    schema = "dataset string, " + ", ".join(f"feature{i} double" for i in range(1, 13))
    new = spark.createDataFrame([("d", *[v] * 12) for v in (1.0, 5.0, None)] + [("new", *[1.0] * 12)], schema)
    rows = {(r.dataset, r.k): tuple(r)[2:] for r in curation.compare_inputs(known, new).collect()}
    assert len(rows) == 24
    assert rows["d", 3] == (2, 2, 1, pytest.approx(2 / 2**0.5), 0.5)
    assert rows["new", 1] == (0, 1, 0, None, None)


def test_lines_are_scored_by_the_classifier_of_their_concept(spark):
    schema = "line_id long, concept int, file_kind string, target int, " + ", ".join(f"feature{i} int" for i in range(1, 7)) + ", tag string"
    lines = spark.createDataFrame([(1, 1, "train", 1, 2, 1, 1, 1, 1, 1, "a"), (2, 1, "test", 0, 3, 1, 1, 1, 1, 1, "b"), (3, 2, "test", 0, 1, 1, 1, 1, 1, 1, "c")], schema)
    model = Network(1, (1,), ("Id",), [np.array([[0.25, 0.5]])], model_id=9)
    rows = concepts.score_with_classifiers(lines, {1: (model, [(1, 2)])}).orderBy("line_id").collect()
    assert [(r.model_id, r.score, r.predicted, r.target) for r in rows] == [(9, 0.75, 1, 1), (9, 0.25, 0, 0), (None, None, None, 0)]


def test_holdout_split_follows_positions_not_key_distances(spark):
    rows = [("far", k) for k in (*range(7), 10**15)] + [("one", 5)]
    split = features.holdout_split(spark.createDataFrame(rows, "dataset string, datanumber long").repartition(5))
    got = {(r.dataset, r.datanumber): r.split for r in split.collect()}
    assert [got["far", k] for k in (*range(7), 10**15)] == ["train"] * 4 + ["validation"] * 2 + ["test"] * 2
    assert got["one", 5] == "test"


def test_scaler_and_standardized_values_by_hand(spark):
    rows = [("d", [1.0, 7.0], [0.0]), ("d", [3.0, 7.0], [4.0])]
    examples = spark.createDataFrame(rows, "dataset string, features array<double>, target array<double>")
    scaler = features.fit_scaler(examples, ["dataset"], 2, 1)
    row = scaler.first()
    assert (row.n, row.x_mean, row.x_std, row.y_mean) == (2, [2.0, 7.0], [pytest.approx(2**0.5), 1.0], [2.0])
    scaled = features.standardize(examples, scaler, ["dataset"])
    assert sorted(r.features for r in scaled.collect()) == [[pytest.approx(-(0.5**0.5)), 0.0], [pytest.approx(0.5**0.5), 0.0]]


def test_one_hot_positions_and_levels_without_training_lines(spark):
    line = lambda i, kind, text: (i, 1, kind, text)
    lines = spark.createDataFrame([
        line(1, "train", " 1 1 1 1 1 1 1 data_1"), line(2, "train", "0\t2 1 1 1 1 1  data_2\r"), line(3, "train", "# note"),
        line(4, "test", " 0 3 1 1 1 1 2 data_3"), line(5, "test", " 0 4 1 1 1 1 2 data_4"),
    ], "line_id long, concept int, file_kind string, line string")
    parsed = concepts.concepts.parse_lines(lines)
    encoded = concepts.concepts.one_hot_encode(parsed, concepts.concepts.fit_vocabulary(parsed))
    assert {r.line_id: (r.indicators, r.label) for r in encoded.collect()} == {
        1: ([1.0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0], 1.0), 2: ([0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0], 0.0),
        4: ([0.0, 0.0, 1.0, 1.0, 1.0, 1.0, 0.0], 0.0),
    }
    reasons = {r.line_id: r.reason for r in concepts.concepts.line_rejects(lines).collect()}
    assert reasons == {3: "comment", 5: "out_of_range"}


def test_importance_is_the_error_added_without_a_feature(spark):
    one = np.array([1.0])
    scaler = Scaler(np.array([2.0, 5.0]), np.array([1.0, 1.0]), one * 0, one)
    net = Network(2, (1,), ("Id",), [np.array([[0.0, 3.0, 0.0]])], scaler)
    rows = [("d", [1.0, 9.0], [-3.0]), ("d", [4.0, 8.0], [6.0])]
    examples = spark.createDataFrame(rows, "dataset string, features array<double>, target array<double>")
    got = {r.k: tuple(r)[2:] for r in scoring.importance_of_features(examples, net).collect()}
    assert got == {1: (2, 0.0, 4.5, 4.5), 2: (2, 0.0, 0.0, 0.0)}
