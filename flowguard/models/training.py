"""Detector training on labelled records.

Training returns the same detector classes that the scoring jobs load, so a model is scored by
the same code whether it was trained here or elsewhere.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from flowguard.functions.records import is_attack, is_complete
from flowguard.models import logistic
from flowguard.models.base import ModelError, ModelTooLarge
from flowguard.models.categories import collect_categories, fit_categories
from flowguard.models.descent import train_layers
from flowguard.models.detectors import LinearDetector, NetworkDetector
from flowguard.models.matrices import OUTPUT, OUTPUT_BIAS
from flowguard.models.registry import FitResult
from flowguard.models.summary import summarised
from flowguard.operators.augment import augment
from flowguard.operators.sampling import sample_balanced
from flowguard.schema import FIELDS, require_columns
from flowguard.sources.storage import materialize

DEFAULT_PENALTY = 0.001
DEFAULT_TOLERANCE = 1e-4

# Strength of the prior on existing weights in an update, as an approximate equivalent sample size.
PRIOR_RECORDS = 20


def filter_trainable_records(records: DataFrame) -> DataFrame:
    """Check that the training columns are present and return only the complete records."""
    require_columns(records, FIELDS, "the training table")
    return records.filter(is_complete())


def fit_linear(
    records: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = DEFAULT_TOLERANCE,
) -> FitResult:
    """Fit a scaler and a logistic regression with an L2 penalty and a term for every category."""
    complete = filter_trainable_records(records)
    with summarised(complete) as summary:
        problem = logistic.LogisticProblem(summary.scaler, penalty)
        try:
            categories = collect_categories(summary.category_counts)
        except ModelTooLarge:
            return logistic.solve_wide(complete, problem, tolerance)
    return logistic.solve(complete, categories, [problem], tolerance)[0]


def update_linear(
    prior: LinearDetector,
    records: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = DEFAULT_TOLERANCE,
) -> FitResult:
    """Update a detector incrementally, without rereading its previous training data.

    The existing weights act as the prior, and the scaler is reused so that they stay valid. New
    categories get new terms. If there are no complete records, the detector is returned unchanged.
    """
    complete = filter_trainable_records(records)
    if not (count := complete.count()):
        return FitResult(prior, 0, 0.0)
    prior_strength = penalty + PRIOR_RECORDS / count
    problem = logistic.LogisticProblem(
        prior.scaler, penalty, None, prior.weights, prior_strength
    )
    [fit] = logistic.solve(complete, fit_categories(complete), [problem], tolerance)
    return replace(
        fit, detector=replace(prior, weights=prior.weights | fit.detector.weights)
    )


def fit_network(records: DataFrame, units: int = 16, seed: int = 0) -> FitResult:
    """Fit a scaler and a neural network with one hidden layer."""
    examples = filter_trainable_records(records).withColumn(
        "target", is_attack().cast("int")
    )
    if (
        examples.filter(is_attack()).isEmpty()
        != examples.filter(~is_attack()).isEmpty()
    ):
        raise ModelError("the training records lack one of the two classes")
    layers = train_layers(examples, classes=(0, 1), units=units, seed=seed)
    normal_weights, attack_weights = layers.output.T
    *output_weights, output_bias = (attack_weights - normal_weights).tolist()
    weights = layers.hidden | {OUTPUT: output_weights, OUTPUT_BIAS: [output_bias]}
    return FitResult(
        NetworkDetector(layers.scaler, weights), layers.passes, layers.loss
    )


def sample_balanced_training_set(
    records: DataFrame, key: str, synthetic_fraction: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return a class-balanced, partly augmented sample of complete records, as in the publisher."""
    complete = filter_trainable_records(records)
    sampled = sample_balanced(complete, key, seed=seed)
    return materialize(
        augment(sampled, [key, "copy_no"], synthetic_fraction, seed, complete)
    )
