"""Applying a saved sequence classifier to keyed feature rows.

Features stay in Spark; the network runs on Arrow batches of rows inside a
pandas function, one NumPy forward pass per batch.  The weights travel with
the function (their size is fixed by the model, not by the data).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators import network
from cadence.operators import sequences as seq
from cadence.sources.models import SequenceModel

SCORE_TYPE = T.StructType([
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("class_index", T.IntegerType()),
])


def probability_udf(weights: dict[str, np.ndarray]):
    """A pandas function: padded features -> (class probabilities, argmax index).

    The argmax takes the first class on a tie.  Customers with short histories often
    have equal features; each different row of a batch passes the network once.
    """
    frozen = {k: np.array(v, dtype=np.float64) for k, v in weights.items()}

    @F.pandas_udf(SCORE_TYPE)
    def score(features: pd.Series) -> pd.DataFrame:
        if len(features) == 0:
            return pd.DataFrame({"probability": [], "class_index": []})
        x = np.vstack([np.asarray(f, dtype=np.float64) for f in features])
        different, member = np.unique(x, axis=0, return_inverse=True)
        p = network.forward(frozen, different)[member.ravel()]
        return pd.DataFrame({
            "probability": list(p),
            "class_index": p.argmax(axis=1).astype(np.int32),
        })

    return score


def score_features(
    rows: DataFrame, model: SequenceModel, features: str = "features",
    probability: str = "probability", prediction: str = "prediction",
) -> DataFrame:
    """Add class probabilities (in the model's class order) and the predicted class."""
    scored = rows.withColumn("_score", probability_udf(model.weights)(F.col(features)))
    classes = F.array(*[F.lit(c) for c in model.classes])
    return scored.withColumn(probability, F.col("_score.probability")).withColumn(
        prediction, F.element_at(classes, F.col("_score.class_index") + 1).cast("int")
    ).drop("_score")


def score_histories(events: DataFrame, key: str, time: str, model: SequenceModel) -> DataFrame:
    """Score every customer of an event table from their whole history.

    Columns: key, version, probability, prediction.
    """
    feats = seq.sequence_features(events, key, time, model.sequence)
    return score_features(feats, model).select(
        key, F.lit(model.version).cast("int").alias("version"), "probability", "prediction"
    )
