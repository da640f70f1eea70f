"""The estimator in a pipeline, and activations that are stored with a network.

All rows are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

from neurospan.estimator import NetworkEstimator, NetworkModel
from neurospan.functions import activations
from neurospan.functions.activations import NumpyActivation

#: The built-in half-slope tangent, written as a user would write an activation.
HALF_TANH = NumpyActivation("half", lambda z: np.tanh(z / 2), lambda z: (1 - np.tanh(z / 2) ** 2) / 2)


def test_a_pipeline_is_saved_and_loaded(spark, tmp_path):
    rows = [(c, s, float(c == "b" or s == "x")) for c in "abc" for s in "xyz" for _ in range(4)]
    table = spark.createDataFrame(rows, "color string, shape string, label double")
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["color", "shape"], outputCols=["c", "s"]),
        OneHotEncoder(inputCols=["c", "s"], outputCols=["cv", "sv"], dropLast=False),
        VectorAssembler(inputCols=["cv", "sv"], outputCol="features"),
        NetworkEstimator(hiddenWidths=[8], activations=["Tanh", "Sigmoid"], eta=1.0, momentum=0.9, maxEpochs=2000, standardize=False),
    ])
    pipeline.save(str(tmp_path / "pipeline"))
    model = Pipeline.load(str(tmp_path / "pipeline")).fit(table)
    model.save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    scores = [[r.prediction for r in m.transform(table).orderBy("color", "shape").collect()] for m in (model, again)]
    assert scores[0] == scores[1]
    found = again.transform(table)
    assert found.where("(prediction >= 0.5) != (label = 1)").count() == 0 and found.columns[-1] == "prediction"


def test_arrays_and_several_outputs(spark, tmp_path):
    rows = [([float(i), float(i % 3)], [2.0 * i, 1.0 - i % 3]) for i in range(30)]
    table = spark.createDataFrame([*rows, ([None, 1.0], [0.0, 0.0])], "x array<double>, y array<double>")
    model = NetworkEstimator(featuresCol="x", labelCol="y", predictionCol="p", hiddenWidths=[], activations=["Id"], maxEpochs=300).fit(table)
    model.save(str(tmp_path / "one"))
    for row in NetworkModel.load(str(tmp_path / "one")).transform(table).collect():
        assert row.p == (None if row.x[0] is None else pytest.approx(row.y, abs=1e-3))
    with pytest.raises(ValueError):
        NetworkEstimator(featuresCol="x", labelCol="y", activations=["Id"]).fit(table)
