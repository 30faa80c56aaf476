"""Multiple-instance learning with gated attention, based on Ilse, Tomczak and Welling (2018).

A document is a bag of passages, and only bags have labels. Passages are encoded, pooled into an
attention-weighted sum per bag, and scored. The encoder, attention and output layers are trained
jointly.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flowguard.llm.passages import NUM_FEATURES, STYLE_FEATURES, Bags

ENCODING_UNITS = 24
ATTENTION_UNITS = 12

BAGS_PER_BATCH = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4

# Prevents a feature with near-zero training variance from dominating after standardization.
MIN_STD = 0.1


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class ForwardPassResult(NamedTuple):
    """Activations and scores for a batch of bags. The first five fields have a row per passage."""

    inputs: np.ndarray
    encodings: np.ndarray
    contents: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def read(self, bags: Bags) -> ForwardPassResult:
        """Run the forward pass to get passage `attention` (summing to 1 per bag) and bag scores."""
        weights, starts = self.weights, bags.starts
        inputs = (bags.passages - self.centre) / self.spread
        encodings = np.tanh(inputs @ weights.encoder + weights.encoder_bias)
        contents = np.tanh(encodings @ weights.content)
        gates = _sigmoid(encodings @ weights.gate)
        logits = (contents * gates) @ weights.relevance
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, starts).repeat(bags.sizes)
        )
        attention = exp_logits / np.add.reduceat(exp_logits, starts).repeat(bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ weights.output + weights.output_bias)
        return ForwardPassResult(
            inputs, encodings, contents, gates, attention, pooled, scores
        )

    def gradients(self, bags: Bags, labels: np.ndarray) -> Weights:
        """Compute the gradient of the bags' mean log loss with respect to each weight."""
        weights = self.weights
        inputs, encodings, contents, gates, attention, pooled, scores = self.read(bags)
        errors = (scores - labels) / len(labels)
        passage_errors = attention * errors.repeat(bags.sizes)
        grad_logits = passage_errors * (
            (encodings - pooled.repeat(bags.sizes, axis=0)) @ weights.output
        )
        grad_product = np.outer(grad_logits, weights.relevance)
        grad_contents = grad_product * gates * (1 - contents**2)
        grad_gates = grad_product * contents * gates * (1 - gates)
        grad_encodings = (1 - encodings**2) * (
            np.outer(passage_errors, weights.output)
            + grad_contents @ weights.content.T
            + grad_gates @ weights.gate.T
        )
        return Weights(
            encoder=inputs.T @ grad_encodings,
            encoder_bias=grad_encodings.sum(axis=0),
            content=encodings.T @ grad_contents,
            gate=encodings.T @ grad_gates,
            relevance=grad_logits @ (contents * gates),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )


def fit_attention(
    bags: Bags, labels: np.ndarray, steps: int, seed: int
) -> AttentionModel:
    """Train with Adam on random mini-batches. With no bags, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    model = AttentionModel(
        np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), _init_weights(rng)
    )
    if not len(labels):
        return model
    # Leave bag-of-words features unscaled, so it takes many labels for a word to outweigh style.
    style_features = bags.passages[:, :STYLE_FEATURES].astype(np.float64)
    model.centre[:STYLE_FEATURES] = style_features.mean(axis=0)
    model.spread[:STYLE_FEATURES] = np.maximum(style_features.std(axis=0), MIN_STD)

    moments = [np.zeros((2, *weight.shape)) for weight in model.weights]
    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(labels), min(BAGS_PER_BATCH, len(labels)), replace=False
        )
        grads = model.gradients(bags.take(batch_indices), labels[batch_indices])
        lr = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, grad, (first_moment, second_moment) in zip(
            model.weights, grads, moments
        ):
            grad = grad + WEIGHT_DECAY * weight
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _init_weights(rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return Weights(
        encoder=sample_normal(NUM_FEATURES, ENCODING_UNITS),
        encoder_bias=np.zeros(ENCODING_UNITS),
        content=sample_normal(ENCODING_UNITS, ATTENTION_UNITS),
        gate=sample_normal(ENCODING_UNITS, ATTENTION_UNITS),
        relevance=sample_normal(ATTENTION_UNITS),
        output=np.zeros(ENCODING_UNITS),
        output_bias=np.zeros(1),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
