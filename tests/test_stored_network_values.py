"""Scoring, errors and the parts of a stored network, against values worked out by hand.

The network is made up for the tests: two hidden units see the first feature only, so that each
step can be followed on paper.
"""

import datetime as dt

import numpy as np
import pytest
from neurospan.operators import features, metrics
from neurospan.operators.network import Network, Scaler
from neurospan.plans import curation, registry, scoring
from neurospan.sources.registry import model_rows

FEATURES = ", ".join(f"feature{i} double" for i in range(1, 13))
DAY = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A model, two labelled rows and three unlabelled ones, of which one lacks a feature."""
    path = str(tmp_path_factory.mktemp("network"))
    scaler = Scaler(np.full(12, 1.0), np.full(12, 2.0), np.full(3, 10.0), np.full(3, 3.0))
    hidden = np.zeros((2, 13))
    hidden[:, :2] = [[0.5, 2.0], [0.0, -1.0]]
    output = np.array([[0.0, 1.0, 0.0], [1.0, 0.0, 1.0], [0.0, 2.0, 0.0]])
    net = Network(12, (2, 3), ("Relu", "Id"), [hidden, output], scaler)
    models, layers = model_rows(spark, [("made-up", scoring.DEFAULT_SEED, scoring.DEFAULT_TAG, net, 0.5)])
    row = lambda first: [first, *[1.0] * 11]
    labelled = [(1, scoring.DEFAULT_DATASET, 1, *row(3.0), 20.5, 17.0, 25.0, DAY, "f"),
                (2, scoring.DEFAULT_DATASET, 2, *row(-1.0), 10.0, 16.0, 10.0, DAY, "f")]
    blind = [(7, "b", 1, *row(3.0)), (8, "b", 2, *row(-1.0)), (9, "b", 3, *row(None))]
    tables = {
        "model_registry": models, "model_layers": layers.select("model_id", "layer", "weights"),
        "labelled_rows": spark.createDataFrame(labelled, f"row_id long, dataset string, datanumber long, {FEATURES}, target_x double, "
                                                         "target_y double, target_z double, loaded_at timestamp, source_file string"),
        "blind_rows": spark.createDataFrame(blind, f"row_id long, dataset string, datanumber long, {FEATURES}"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def _rows(frame, *order):
    return [tuple(r) for r in frame.orderBy(*(order or frame.columns[:1])).collect()]


def test_predictions_and_errors(spark, folder):
    first, second = [17.5, 13.0, 25.0], [10.0, 16.0, 10.0]
    dataset = scoring.DEFAULT_DATASET
    assert _rows(scoring.predict(spark, folder), "datanumber") == [(dataset, 1, first), (dataset, 2, second)]
    assert _rows(scoring.mean_squared_error(spark, folder)) == [(dataset, 2, 12.5)]
    assert _rows(scoring.mean_euclidean_error(spark, folder)) == [(dataset, 2, 2.5)]
    beside = _rows(scoring.prediction_vs_target(spark, folder).where("datanumber = 1").select("k", "pred", "target", "error"), "k")
    assert beside == [(0, 17.5, 20.5, -3.0), (1, 13.0, 17.0, -4.0), (2, 25.0, 25.0, 0.0)]
    assert _rows(scoring.prediction_extents(spark, folder), "k") == [(0, 10.0, 20.5), (1, 13.0, 17.0), (2, 10.0, 25.0)]
    scored = _rows(scoring.score_unlabelled(spark, folder).select("row_id", "pred"), "row_id")
    assert scored == [(7, first), (8, second), (9, None)]


def test_written_predictions_keep_the_position_of_a_row_without_one(spark, folder, tmp_path):
    written = scoring.write_predictions(spark, folder, dataset="b", path=str(tmp_path / "out"))
    got = _rows(written.select("position", "out1", "out2", "out3"), "position")
    assert got == [(1, 17.5, 13.0, 25.0), (2, 10.0, 16.0, 10.0), (3, None, None, None)]


def test_each_step_of_the_first_layer(spark, folder):
    assert _rows(scoring.dense_affine(spark, folder), "row_id", "unit") == [(7, 0, 2.5), (7, 1, -1.0), (8, 0, -1.5), (8, 1, 1.0)]
    assert _rows(scoring.dense_activate(spark, folder), "row_id", "unit") == [(7, 0, 2.5, 1.0), (7, 1, 0.0, 0.0), (8, 0, 0.0, 0.0), (8, 1, 1.0, 1.0)]
    outputs = _rows(scoring.forward_activations(spark, folder), "row_id", "layer")
    assert [r[2] for r in outputs] == [[2.5, 0.0], [2.5, 1.0, 5.0], [0.0, 1.0], [0.0, 2.0, 0.0]]


def test_stored_model_and_its_edges(spark, folder):
    assert [(r.model_id, r.valid) for r in registry.load_models(spark, folder).collect()] == [("made-up", True)]
    edges = {(r.layer, r.unit, r.input): (r.weight, r.sign, r.strength) for r in registry.weight_edges(spark, folder).collect()}
    assert len(edges) == 2 * 13 + 3 * 3
    assert edges[0, 1, 1] == (-1.0, "negative", 0.5) and edges[0, 0, 0] == (0.5, "positive", 0.25) and edges[1, 0, 0] == (0.0, "zero", 0.0)


def test_curated_examples(spark, folder):
    got = curation.assemble_examples(spark, folder).orderBy("datanumber").collect()
    assert [(r.features[0], len(r.features), r.target) for r in got] == [(3.0, 12, [20.5, 17.0, 25.0]), (-1.0, 12, [10.0, 16.0, 10.0])]


def test_classifier_metrics_and_inclusive_threshold(spark):
    scores = spark.createDataFrame([("a", 1.0, 0.5), ("a", 0.0, 0.7), ("a", 0.0, 0.1), ("b", -1.0, 0.9)], "g string, y double, s double")
    assert _rows(metrics.accuracy(scores.where("g = 'a'"), ["g"], "y", "s")) == [("a", 3, pytest.approx(2 / 3))]
    assert _rows(metrics.zero_one_loss(scores, ["g"], "y", "s", positive=1, negative=-1).where("g = 'b'")) == [("b", 1, 4.0, 1)]
    values = spark.createDataFrame([(1.0, None), (3.0, 5.0)], "u double, v double")
    assert _rows(metrics.mean_and_variance(values, ["u", "v"]), "metric") == [("u", 2, 2.0, 1.0), ("v", 1, 5.0, 0.0)]
