"""The feature and model steps as ``pyspark.ml`` stages.

``Pipeline(stages=[PeriodFeatures(), SequenceClassifier(runDir=...)])`` is fitted
to the complete log rows of the training customers and turns the rows of any
customers into one prediction each.  Both it and the fitted pipeline can be
saved and loaded like other pipelines.
"""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators import labels, scoring
from cadence.operators import sequences as seq
from cadence.plans.purchase_log import COLS
from cadence.plans.training import fit_to_features, plan_training
from cadence.session import new_run_dir
from cadence.settings import ModelSettings, SequenceSettings
from cadence.sources.models import SequenceModel, load_model, save_model


class PeriodFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Purchase rows to one row of padded period features per customer.

    Where the rows have a purchase volume, the customer's class comes with them.
    The settings travel in the metadata of ``features``.
    """

    periodDays = Param(Params._dummy(), "periodDays", "width of a period", TypeConverters.toInt)
    maxLen = Param(Params._dummy(), "maxLen", "length of the features", TypeConverters.toInt)
    padding = Param(Params._dummy(), "padding", "side of the zeros: pre or post", TypeConverters.toString)
    truncating = Param(Params._dummy(), "truncating", "side that long histories lose: pre or post",
                       TypeConverters.toString)
    lowSales = Param(Params._dummy(), "lowSales", "largest volume of class 0", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, periodDays=20, maxLen=10, padding="post", truncating="pre", lowSales=1.0):
        super().__init__()
        self._setDefault(periodDays=20, maxLen=10, padding="post", truncating="pre", lowSales=1.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = SequenceSettings(*[self.getOrDefault(name) for name in (
            "periodDays", "maxLen", "padding", "truncating")])
        low_sales = self.getOrDefault("lowSales")
        rows = seq.sequence_features(dataset, COLS.key, COLS.time, settings).select(
            COLS.key, F.col("features").alias("features", metadata={
                "sequence": asdict(settings), "low_sales": low_sales}))
        if COLS.volume not in dataset.columns:
            return rows
        classes = labels.customer_targets(dataset, low_sales, COLS).select(COLS.key, COLS.label)
        return rows.join(classes, COLS.key)


class SequenceClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the recurrent classifier to the rows of :class:`PeriodFeatures`.

    Some customers are held out for validation and the others' classes balanced.
    A fit that stopped goes on from its last epoch if ``runDir`` is the same
    folder on shared storage; without it, each fit takes a new one.
    """

    units = Param(Params._dummy(), "units", "recurrent units", TypeConverters.toInt)
    epochs = Param(Params._dummy(), "epochs", "passes over the training rows", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "first step size", TypeConverters.toFloat)
    runDir = Param(Params._dummy(), "runDir", "folder of the fit", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, units=64, epochs=10, learningRate=1e-3, runDir=""):
        super().__init__()
        self._setDefault(units=64, epochs=10, learningRate=1e-3, runDir="")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SequenceClassifierModel:
        made_with = dataset.schema["features"].metadata
        if "sequence" not in made_with:
            raise ValueError("features must come from PeriodFeatures, which notes its settings with them")
        settings = replace(
            ModelSettings(), units=self.getOrDefault("units"), epochs=self.getOrDefault("epochs"),
            learning_rate=self.getOrDefault("learningRate"), low_sales=made_with["low_sales"],
            sequence=SequenceSettings(**made_with["sequence"]))
        run_dir = self.getOrDefault("runDir") or new_run_dir(dataset.sparkSession, "classifier-stage")
        customers = plan_training(dataset.select(COLS.key, COLS.label))
        run = fit_to_features(dataset.select(COLS.key, "features"), customers, run_dir, settings)
        return SequenceClassifierModel(run.model)


class SequenceClassifierModel(Model, MLReadable, MLWritable):
    """Adds ``probability`` and ``prediction`` to rows with ``features``."""

    def __init__(self, model: SequenceModel):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return scoring.score_features(dataset, self.model)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, stage: SequenceClassifierModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        save_model(self.sparkSession, self.stage.model, f"{path}/model")


class _ModelReader(MLReader):
    def load(self, path: str) -> SequenceClassifierModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = SequenceClassifierModel(load_model(self.sparkSession, f"{path}/model"))
        stage._resetUid(metadata["uid"])
        return stage
