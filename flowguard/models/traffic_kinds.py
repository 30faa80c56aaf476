"""Multiclass classifier that predicts the traffic label rather than just attack or normal."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.costly import prevent_filter_pushdown
from flowguard.models.base import collect_parameters
from flowguard.models.descent import train_layers
from flowguard.models.matrices import (
    Features,
    TermWeights,
    apply_batch_udf,
    nan_to_null,
    scale_inputs,
)
from flowguard.models.scaler import Scaler
from flowguard.models.training import filter_trainable_records
from flowguard.schema import MODEL_INPUTS, require_columns
from flowguard.sources.storage import read_json, write_json

# Limits the number of scores (records x labels) that a task holds in memory at once.
MAX_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TrafficClassifier:
    """A neural network with the layout of `descent.Layers` and one output per label."""

    scaler: Scaler
    labels: Sequence[str]
    hidden: Mapping[str, Sequence[float]]
    output: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, records: DataFrame, units: int = 32, seed: int = 0) -> Self:
        labelled = filter_trainable_records(records).filter(F.col("label").isNotNull())
        label_rows = collect_parameters(
            labelled.select("label").distinct(), "the list of labels"
        )
        labels = sorted(row.label for row in label_rows)
        layers = train_layers(
            labelled.withColumn("target", F.col("label")), labels, units, seed
        )
        return cls(layers.scaler, labels, layers.hidden, layers.output.tolist())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            Scaler.load(spark, folder), **read_json(spark, f"{folder}/classifier.json")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scaler.save(spark, folder)
        document = {"labels": self.labels, "hidden": self.hidden, "output": self.output}
        write_json(spark, f"{folder}/classifier.json", document)

    def classify(self, records: DataFrame) -> DataFrame:
        """Add `predicted_label` and its probability, `confidence`; null for incomplete records."""
        require_columns(records, MODEL_INPUTS, "the model input")
        labels = pa.array(self.labels)
        scaling = self.scaler.scaling()
        hidden_weights = TermWeights(self.hidden)
        *output_weights, biases = np.array(self.output)

        def predict_top_class(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            logits = sum(map(np.outer, output_weights, activations), biases[:, None])
            return logits.argmax(axis=0), 1 / sum(np.exp(logits - logits.max(axis=0)))

        def predict_batch(features: Features) -> pa.Array:
            activations = np.maximum(
                hidden_weights.sums(scale_inputs(features, scaling)), 0
            )
            chunks = np.array_split(
                activations,
                activations.shape[1] * len(labels) // MAX_SCORES_PER_BATCH + 1,
                axis=1,
            )
            label_indices, confidence = map(
                np.concatenate, zip(*map(predict_top_class, chunks))
            )
            predicted_labels = labels.take(
                pa.array(label_indices, mask=np.isnan(confidence))
            )
            columns = [predicted_labels, nan_to_null(confidence)]
            return pa.StructArray.from_arrays(
                columns, ["predicted_label", "confidence"]
            )

        prediction = apply_batch_udf(
            predict_batch, "predicted_label string, confidence double"
        )
        return (
            records.withColumn("kind", prediction)
            .withColumn("kind", prevent_filter_pushdown(F.col("kind")))
            .select(*records.columns, "kind.*")
        )
