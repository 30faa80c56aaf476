"""Train a network with one hidden layer by parameter averaging.

The records are shuffled once, so that every partition holds a random subset. In each epoch all
tasks start from the same weights and train on their own partition, and the results are averaged
(McDonald, Hall and Mann's iterative parameter mixing). Spark ML's multilayer perceptron makes only
one update per epoch and does not support ReLU activations.

The schedule is independent of the data size. In each epoch a task iterates over its partition once,
in `UPDATES_PER_PASS` equal strides. Each mini-batch is one stride plus the next `LOOK_AHEAD`
records, which guarantees a minimum batch size, and updates only the categories it contains.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.models.base import require_size_within_limit
from flowguard.models.blocks import (
    DENSE_INPUTS,
    CATEGORY_SLICE,
    TARGET,
    pack,
    scale,
    term_inputs,
    unpack_blocks,
)
from flowguard.models.categories import collect_categories, model_terms
from flowguard.models.matrices import Scaling
from flowguard.models.scaler import Scaler
from flowguard.models.summary import summarised
from flowguard.schema import MODEL_INPUTS
from flowguard.sources.storage import cached
from flowguard.tasks import (
    ship_module_to_executors,
    sum_over_partitions,
    shuffle_partition_count,
)

ship_module_to_executors(__name__)

# One learning rate per epoch.
LEARNING_RATES = (0.01, 0.01, 0.005, 0.002, 0.001)
# Each category appears in few mini-batches, so category weights use a higher learning rate.
CATEGORY_LR_MULTIPLIER = 10
PENALTY = 0.0003
UPDATES_PER_PASS = 200
LOOK_AHEAD = 128
# Min and max partition size: smaller partitions train poorly, larger ones don't fit in memory.
RECORDS_PER_TASK = (20_000, 500_000)


class Layers(NamedTuple):
    """`hidden` maps each term to its per-unit weights; `output` has a row per unit, then biases."""

    scaler: Scaler
    hidden: dict[str, list[float]]
    output: np.ndarray
    passes: int
    loss: float


def train_layers(
    train_df: DataFrame, classes: Sequence, units: int, seed: int
) -> Layers:
    """Train the network on complete records to predict `target`, which is one of `classes`."""
    with summarised(train_df) as (num_records, scaler, category_counts):
        terms = model_terms(collect_categories(category_counts))
    require_size_within_limit(8 * units * (len(terms) + len(classes)), "the network")
    rng = np.random.default_rng(seed)
    # Null categories map to an extra padding row that is always zero.
    hidden = np.zeros((len(terms) + 1, units))
    hidden[:DENSE_INPUTS] = rng.normal(0, 0.1, (DENSE_INPUTS, units))
    output = rng.normal(0, 0.1, (units + 1, len(classes)))
    # Positive biases start every unit active, so that a category alone is enough to train it.
    hidden[0] = np.abs(hidden[0])

    min_records, max_records = RECORDS_PER_TASK
    parallelism = min(
        num_records // min_records, shuffle_partition_count(train_df.sparkSession)
    )
    shuffled_df = (
        train_df.select(*MODEL_INPUTS, "target")
        .repartition(max(parallelism, math.ceil(num_records / max_records)))
        .sortWithinPartitions(F.rand(seed))
    )
    offsets = np.cumsum([1, len(hidden), hidden.size, output.size])
    with cached(pack(shuffled_df, terms, classes)) as blocks_df:
        for rate in LEARNING_RATES:
            train_fn = partial(_train_partition, hidden, output, scaler.scaling(), rate)
            sums = sum_over_partitions(blocks_df, train_fn, (offsets[-1],))
            [loss], term_counts, hidden_sums, output_sums = np.split(sums, offsets[:-1])
            hidden = (
                hidden_sums.reshape(hidden.shape) / np.maximum(term_counts, 1)[:, None]
            )
            output = output_sums.reshape(output.shape) / num_records
    weights_by_term = dict(zip(terms, hidden.tolist()))
    return Layers(
        scaler, weights_by_term, output, len(LEARNING_RATES), float(loss / num_records)
    )


def _train_partition(
    hidden: np.ndarray,
    output: np.ndarray,
    scaling: Scaling,
    rate: float,
    share: Iterator[pa.RecordBatch],
) -> np.ndarray | int:
    """Train one epoch on a partition; return its total loss, term counts and count-weighted layers.

    Weighting a category by its count stops partitions without it from diluting the average.
    """
    blocks = [
        scale(block, scaling) for packed in share for block in unpack_blocks(packed)
    ]
    if not blocks:
        return 0
    block = np.hstack(blocks)
    hidden = hidden.copy()
    output = output.copy()
    num_records, total_loss = block.shape[1], 0.0
    dense_layers = hidden[:DENSE_INPUTS], output
    moments = [np.zeros((2, *layer.shape)) for layer in dense_layers]
    squared_grad_sums = np.zeros(len(hidden))
    batch_bounds = np.linspace(0, num_records, UPDATES_PER_PASS + 1).astype(int)
    for step, (start, end) in enumerate(pairwise(batch_bounds), start=1):
        batch = block.take(np.arange(start, end + LOOK_AHEAD) % num_records, axis=1)
        loss, dense_grads, indices, grads = _compute_loss_and_gradients(
            hidden, output, batch
        )
        total_loss += loss * (end - start)
        # Use Adam for the dense layers and row-wise AdaGrad for the category weights.
        bias_corrected_rate = rate * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for layer, grad, (first_moment, second_moment) in zip(
            dense_layers, dense_grads, moments
        ):
            grad += PENALTY * layer
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            layer -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
        squared_grad_sums[indices] += np.mean(grads**2, axis=1)
        step_sizes = (
            CATEGORY_LR_MULTIPLIER * rate / (np.sqrt(squared_grad_sums[indices]) + 1e-6)
        )
        hidden[indices] -= step_sizes[:, None] * grads
        hidden[-1] = 0

    term_counts = np.bincount(
        block[CATEGORY_SLICE].astype(int).ravel(), minlength=len(hidden)
    )
    term_counts[:DENSE_INPUTS] = num_records
    weighted_layers = (hidden * term_counts[:, None]).ravel(), (
        output * num_records
    ).ravel()
    return np.concatenate([[total_loss], term_counts, *weighted_layers])


def _compute_loss_and_gradients(
    hidden: np.ndarray, output: np.ndarray, block: np.ndarray
) -> tuple[float, tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
    """Return mean cross-entropy, dense gradients, observed category indices and their gradients."""
    inputs = term_inputs(block, DENSE_INPUTS)
    category_indices = block[CATEGORY_SLICE].astype(int)
    pre_activations = (
        hidden[:DENSE_INPUTS].T @ inputs + hidden[category_indices].sum(axis=0).T
    )
    activations = np.vstack([np.maximum(pre_activations, 0), inputs[0]])
    logits = output.T @ activations
    logits -= logits.max(axis=0)
    log_probs = logits - np.log(np.exp(logits).sum(axis=0))

    target_indices = block[TARGET].astype(int), np.arange(block.shape[1])
    output_deltas = np.exp(log_probs)
    output_deltas[target_indices] -= 1
    output_deltas /= block.shape[1]
    hidden_deltas = ((output[:-1] @ output_deltas) * (pre_activations > 0)).T
    unique_indices, inverse = np.unique(category_indices, return_inverse=True)
    category_grads = np.zeros((len(unique_indices), hidden.shape[1]))
    np.add.at(category_grads, inverse.reshape(category_indices.shape), hidden_deltas)
    dense_grads = inputs @ hidden_deltas, activations @ output_deltas.T
    return (
        -log_probs[target_indices].mean(),
        dense_grads,
        unique_indices,
        category_grads,
    )
