"""Scoring with a user-supplied Python model."""

import importlib
import inspect
from dataclasses import dataclass
from typing import Protocol, Self

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.costly import prevent_filter_pushdown
from flowguard.models.base import ModelError, require_size_within_limit
from flowguard.models.detectors import LinearDetector
from flowguard.models.matrices import (
    Features,
    MatrixLinear,
    apply_batch_udf,
    scale_inputs,
)
from flowguard.models.registry import resolve_model_folder
from flowguard.models.scaler import Scaler
from flowguard.schema import MODEL_INPUTS, PREDICTION, require_columns


class Predictor(Protocol):
    def predict(self, inputs: pd.DataFrame) -> pd.DataFrame:
        """Return one `attack_prediction` per row of the 41 model inputs, preserving row order."""


@dataclass(frozen=True)
class PluginModel:
    """Runs a picklable predictor on the executors, one Arrow batch at a time.

    Only the features leave the JVM, so the predictor never sees a label, and Spark keeps each
    prediction aligned with its row.
    """

    scaler: Scaler
    predictor: Predictor
    name: str = "plugin"

    def __post_init__(self):
        if not callable(getattr(self.predictor, "predict", None)):
            raise ModelError(f"{type(self.predictor).__name__} has no predict method")
        require_size_within_limit(
            len(cloudpickle.dumps(self.predictor)), "the pickled model"
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        factory: str,
        model_folder: str,
        scaler_folder: str | None = None,
    ) -> Self:
        """Load the predictor from `factory` and the scaler from `scaler_folder` or `model_folder`.

        A registry folder of numbered versions, as saved by training, resolves to the deployed one.
        """
        scaler = Scaler.load(
            spark, resolve_model_folder(spark, scaler_folder or model_folder)
        )
        return cls(
            scaler, load_predictor(factory, resolve_model_folder(spark, model_folder))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        require_columns(df, MODEL_INPUTS, "the model input")
        predictor = self.predictor
        scaling = self.scaler.scaling()

        def predict_batch(features: Features) -> pa.Array:
            inputs = pa.table(scale_inputs(features, scaling)).to_pandas()
            output = predictor.predict(inputs)
            if PREDICTION not in getattr(output, "columns", ()):
                raise ValueError(f"the model's output lacks the column {PREDICTION}")
            if len(output) != len(inputs):
                raise ValueError(
                    f"the model made {len(output)} predictions for {len(inputs)} rows"
                )
            return pa.array(output[PREDICTION].astype("Int32"))

        predictions_df = df.withColumn(
            PREDICTION, apply_batch_udf(predict_batch, "int")
        )
        return predictions_df.withColumn(
            PREDICTION, prevent_filter_pushdown(F.col(PREDICTION))
        )


def load_predictor(factory: str, folder: str | None = None) -> Predictor:
    """Import and call the function or class given as 'package.module:name' to build a predictor.

    If the factory has a `folder` parameter, the model folder is passed to it.
    """
    module_name, _, attr_name = factory.partition(":")
    try:
        build = getattr(importlib.import_module(module_name), attr_name)
        return (
            build(folder=folder)
            if "folder" in inspect.signature(build).parameters
            else build()
        )
    except Exception as error:
        raise ModelError(f"cannot load the model {factory}: {error}") from error


def stored_linear_predictor(folder: str) -> Predictor:
    """Example factory that loads the linear weights in `folder` as a predictor."""
    return MatrixLinear(LinearDetector.load(SparkSession.active(), folder).weights)
