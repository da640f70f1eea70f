"""The trainer as an estimator for ``pyspark.ml`` pipelines.

``NetworkEstimator`` trains one feed-forward network and gives a ``NetworkModel``. Features are an
array or a vector, as ``VectorAssembler`` and the encoders make them; the label is a number, or an
array for networks with several outputs. Both can be saved and loaded, alone or in a pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from neurospan.operators.fitting import Candidate, TrainConfig
from neurospan.operators.network import Network, predict_column
from neurospan.operators.training import train
from neurospan.sources.registry import load_network, model_rows


def _numbers(df: DataFrame, name: str) -> Column:
    """A column of arrays, vectors or numbers as arrays of doubles."""
    kind = df.schema[name].dataType
    if kind.typeName() in ("vectorudt", "udt"):
        return vector_to_array(name)
    return (F.col(name) if isinstance(kind, ArrayType) else F.array(name)).cast("array<double>")


class NetworkEstimator(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Full-batch training with momentum and weight decay. Rows with a null or non-finite value
    are left out of it."""

    hiddenWidths = Param(Params._dummy(), "hiddenWidths", "units of each hidden layer", TypeConverters.toListInt)
    activations = Param(Params._dummy(), "activations", "activation of each layer, the output last", TypeConverters.toListString)
    eta = Param(Params._dummy(), "eta", "learning rate", TypeConverters.toFloat)
    decay = Param(Params._dummy(), "decay", "weight decay", TypeConverters.toFloat)
    momentum = Param(Params._dummy(), "momentum", "momentum", TypeConverters.toFloat)
    maxEpochs = Param(Params._dummy(), "maxEpochs", "most epochs", TypeConverters.toInt)
    tolerance = Param(Params._dummy(), "tolerance", "change of the error, in percent, that ends training; 0 is off", TypeConverters.toFloat)
    weightRange = Param(Params._dummy(), "weightRange", "largest initial weight", TypeConverters.toFloat)
    standardize = Param(Params._dummy(), "standardize", "whether to scale features and labels", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", seed=1, hiddenWidths=(20,),
                 activations=("Tanh", "Id"), eta=0.1, decay=0.0, momentum=0.5, maxEpochs=100, tolerance=0.0,
                 weightRange=0.7, standardize=True):
        super().__init__()
        self._setDefault(seed=1, hiddenWidths=[20], activations=["Tanh", "Id"], eta=0.1, decay=0.0, momentum=0.5,
                         maxEpochs=100, tolerance=0.0, weightRange=0.7, standardize=True)
        self._set(**{k: list(v) if isinstance(v, tuple) else v for k, v in self._input_kwargs.items()})

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        get = self.getOrDefault
        rows = dataset.select(
            F.lit("all").alias("group"), F.lit("all").alias("role"), F.lit(True).alias("fit"),
            _numbers(dataset, get("featuresCol")).alias("x"), _numbers(dataset, get("labelCol")).alias("y"))
        first = rows.where("x is not null and y is not null").select(F.size("x"), F.size("y")).first()
        if first is None:
            raise ValueError("there are no rows to train on")
        widths = (*get("hiddenWidths"), first[1])
        if len(widths) != len(get("activations")):
            raise ValueError(f"{len(widths)} layers need as many activations")
        candidate = Candidate(self.uid, "all", get("seed"), widths, tuple(get("activations")), get("eta"), get("decay"),
                              get("momentum"), get("maxEpochs"), get("tolerance"), get("weightRange"))
        config = TrainConfig(first[0], first[1], ("all",), standardize=get("standardize"), keep_curves=False)
        fitted, = train(rows, [candidate], config)
        return self._copyValues(NetworkModel(fitted.network()))


class NetworkModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, MLReadable, MLWritable):
    """A trained network. Its prediction is a number, or an array for several outputs; null where a
    feature is null or not finite."""

    def __init__(self, network: Network):
        super().__init__()
        self.network = network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored, out = f"{self.uid}_x", self.getOrDefault("predictionCol")
        rows = predict_column(dataset.withColumn(scored, _numbers(dataset, self.getOrDefault("featuresCol"))),
                              self.network, scored, out).drop(scored)
        return rows.withColumn(out, F.get(out, F.lit(0))) if self.network.n_outputs == 1 else rows

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: NetworkModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        for name, rows in zip(("models", "layers"), model_rows(self.sparkSession, [(self.model.uid, 0, "", self.model.network, 0.0)])):
            rows.write.parquet(f"{path}/{name}")


class _ModelReader(MLReader):
    def load(self, path: str) -> NetworkModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        models, layers = (self.sparkSession.read.parquet(f"{path}/{name}") for name in ("models", "layers"))
        model = NetworkModel(load_network(models, layers, model_id=metadata["uid"]))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
