"""The model store: saved classifier versions and one-folder model artifacts.

A model is its settings (classes in output order, sequence length, period
width, padding, truncation, class threshold, units) plus its weights, one row
per weight ``(version, tensor, i, j, value)``.  Weights are few and of a size
fixed by ``units`` and the class count, so they are the one thing a job
brings to the driver; the size is checked before anything is collected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import network
from cadence.settings import SequenceSettings
from cadence.sources.keyed import committed_batch_paths, new_attempt_path
from cadence.sources.tables import MODEL_SETTINGS_SCHEMA, MODEL_WEIGHTS_SCHEMA, read_table

# The session setting that names the model store of jobs that aren't given one.
STORE_SETTING = "spark.cadence.modelStore"


@dataclass
class SequenceModel:
    """A saved recurrent sequence classifier."""

    version: int
    classes: list[int]
    weights: dict[str, np.ndarray]
    max_len: int = 10
    period_days: int = 20
    padding: str = "post"
    truncating: str = "pre"
    low_sales: float = 1.0
    units: int = 64
    created_at: dt.datetime = field(default_factory=lambda: dt.datetime(1970, 1, 1))
    note: str | None = None

    @property
    def sequence(self) -> SequenceSettings:
        return SequenceSettings(self.period_days, self.max_len, self.padding, self.truncating)

    def settings_row(self) -> tuple:
        return (self.version, self.created_at, list(self.classes), self.max_len, self.period_days,
                self.padding, self.truncating, float(self.low_sales), self.units, self.note)

    def weight_rows(self) -> list[tuple]:
        rows = []
        for name in network.TENSORS:
            w = self.weights[name]
            for i in range(w.shape[0]):
                for j in range(w.shape[1]):
                    rows.append((self.version, name, i, j, float(w[i, j])))
        return rows


def collect_weights(weights: DataFrame, units: int, n_classes: int) -> dict[str, np.ndarray]:
    """Weights rows to arrays, after checking their number against the model size."""
    expected = network.weight_count(units, n_classes)
    rows = (
        weights.groupBy("tensor", "i", "j").agg(F.first("value").alias("value"))
        .limit(expected + 1).collect()
    )
    if len(rows) != expected:
        raise ValueError(f"model has {len(rows)} weights; {units} units need {expected}")
    shapes = network.tensor_shapes(units, n_classes)
    out = {name: np.full(shape, np.nan) for name, shape in shapes.items()}
    for r in rows:
        out[r.tensor][r.i, r.j] = r.value
    for name, w in out.items():
        if np.isnan(w).any():
            raise ValueError(f"tensor {name!r} is incomplete")
    return out


def _model_from(settings_row, weights: DataFrame) -> SequenceModel:
    s = settings_row.asDict()
    classes = list(s["classes"])
    return SequenceModel(
        version=s["version"], classes=classes,
        weights=collect_weights(weights, s["units"], len(classes)),
        max_len=s["max_len"], period_days=s["period_days"], padding=s["padding"],
        truncating=s["truncating"], low_sales=s["low_sales"], units=s["units"],
        created_at=s["created_at"], note=s["note"],
    )


def store_of(spark: SparkSession, store: str | None) -> str | None:
    """The folder ``store``, or the one that the session setting ``spark.cadence.modelStore`` names."""
    return store or spark.conf.get(STORE_SETTING, None)


def promote(spark: SparkSession, store: str, version: int) -> None:
    """Let ``version`` serve: jobs that load a model from ``store`` get it if they name none.

    The choice is a new numbered entry that counts once it is complete, so readers
    see either the old or the new version.
    """
    folder = f"{store}/serving"
    number = max(committed_batch_paths(spark, folder), default=0) + 1
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.parquet(
        new_attempt_path(folder, number))


def serving_version(spark: SparkSession, store: str | None) -> int | None:
    """The version last promoted in ``store``, if any."""
    choices = committed_batch_paths(spark, f"{store}/serving") if store else {}
    return spark.read.parquet(choices[max(choices)]).first().version if choices else None


def published_models(spark: SparkSession, store: str | None) -> dict[int, str]:
    """Version -> artifact folder of the models published in ``store``."""
    store = store_of(spark, store)
    return committed_batch_paths(spark, store, "settings/_SUCCESS") if store else {}


def model_versions(spark: SparkSession, data_dir: str, store: str | None = None) -> list[int]:
    """Versions in the model tables of ``data_dir`` and those published in ``store``, ascending."""
    rows = read_table(spark, data_dir, "model_settings").select("version").distinct().collect()
    return sorted({r.version for r in rows} | set(published_models(spark, store)))


def load_saved_model(spark: SparkSession, data_dir: str, version: int | None = None,
                     store: str | None = None) -> SequenceModel:
    """A version from the model tables of ``data_dir`` or from ``store``.

    By default it is the one promoted in ``store``, or else the latest.
    """
    if version is None:
        version = serving_version(spark, store_of(spark, store))
    if version is None:
        version = max(model_versions(spark, data_dir, store), default=None)
    published = published_models(spark, store)
    if version in published:
        return load_model(spark, published[version])
    row = read_table(spark, data_dir, "model_settings").filter(F.col("version") == version).limit(1).collect()
    if not row:
        raise ValueError(f"no saved model version {version!r}")
    weights = read_table(spark, data_dir, "model_weights").filter(F.col("version") == version)
    return _model_from(row[0], weights)


def publish_model(spark: SparkSession, model: SequenceModel, data_dir: str,
                  store: str) -> tuple[SequenceModel, str]:
    """Save ``model`` in ``store`` as the version after all others; returns it and its folder.

    Versions that are already there never change.
    """
    latest = max(model_versions(spark, data_dir, store), default=0)
    model = replace(model, version=latest + 1)
    return model, save_model(spark, model, new_attempt_path(store, model.version))


def save_model(spark: SparkSession, model: SequenceModel, path: str) -> str:
    """Write ``model`` as one artifact folder: ``weights``, then ``settings``, which completes it."""
    spark.createDataFrame(model.weight_rows(), MODEL_WEIGHTS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/weights"
    )
    spark.createDataFrame([model.settings_row()], MODEL_SETTINGS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/settings"
    )
    return path


def artifact_weights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_WEIGHTS_SCHEMA).parquet(f"{path}/weights")


def load_model(spark: SparkSession, path: str) -> SequenceModel:
    """Read an artifact written by :func:`save_model`; nothing is refitted."""
    settings = spark.read.schema(MODEL_SETTINGS_SCHEMA).parquet(f"{path}/settings").collect()
    if len(settings) != 1:
        raise ValueError(f"artifact {path!r} must hold one settings row, not {len(settings)}")
    return _model_from(settings[0], artifact_weights(spark, path))
