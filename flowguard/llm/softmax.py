"""Sparse multinomial logistic regression for small datasets, calibrated by temperature scaling."""

import numpy as np

STEPS = 600
LEARNING_RATE = 0.15
L1_PENALTY = 2e-5
L2_PENALTY = 1e-4

TEMPERATURES = np.geomspace(0.5, 4, 31)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class SparseBinaryMatrix:
    """A sparse binary matrix built from the column indices of each row's nonzero entries."""

    def __init__(self, col_indices: list[list[int]], width: int):
        self.height, self.width = len(col_indices), width
        self._rows = np.repeat(
            np.arange(len(col_indices)), [len(row) for row in col_indices]
        )
        self._columns = np.array(
            [column for row in col_indices for column in row], np.int64
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return _scatter_add_rows(matrix[self._columns], self._rows, self.height)

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        return _scatter_add_rows(matrix[self._rows], self._columns, self.width)


def fit_softmax(
    inputs: SparseBinaryMatrix, labels: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases with proximal AdaGrad. The L1 penalty zeroes out most weights."""
    weights = np.zeros((inputs.width, num_classes))
    biases = np.zeros(num_classes)
    grad_sq_sums = np.full_like(weights, 1e-6)
    bias_grad_sq_sums = np.full_like(biases, 1e-6)
    one_hot = np.eye(num_classes)[labels]
    for _ in range(STEPS):
        errors = (softmax(inputs.times(weights) + biases) - one_hot) / len(labels)
        grads = inputs.transposed_times(errors) + L2_PENALTY * weights
        bias_grads = errors.sum(0)
        grad_sq_sums += grads**2
        bias_grad_sq_sums += bias_grads**2
        step_sizes = LEARNING_RATE / np.sqrt(grad_sq_sums)
        weights -= step_sizes * grads
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_sizes * L1_PENALTY, 0
        )
        biases -= LEARNING_RATE * bias_grads / np.sqrt(bias_grad_sq_sums)
    return weights, biases


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximizes held-out log-likelihood, or 1 for empty input."""
    if not len(labels):
        return 1.0
    label_idx = np.arange(len(labels)), labels
    return max(
        TEMPERATURES, key=lambda t: np.log(softmax(logits / t)[label_idx] + 1e-12).sum()
    )


def _scatter_add_rows(
    values: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(row_indices, column, num_rows) for column in values.T]
    )
