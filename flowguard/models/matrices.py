"""Models as NumPy matrices, applied to Arrow batches on the executors.

A network layer is a matrix product. Written as column expressions it has about 700 terms, which
Spark takes longer to plan, compile and run than it takes to pass the batch to NumPy.

Arrays here have one column per record. Sums are accumulated term by term rather than by BLAS, whose
rounding depends on a record's position in the batch, so identical records get identical results.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowguard.schema import CATEGORICAL, MODEL_INPUTS, PREDICTION
from flowguard.tasks import ship_module_to_executors

ship_module_to_executors(__name__)

BIAS = "bias"
OUTPUT = "output"
OUTPUT_BIAS = "output_bias"

Features = Mapping[str, pa.Array]
Inputs = Mapping[str, np.ndarray | pa.Array | pd.Series]
# The mean and the divisor of each numeric feature.
Scaling = Mapping[str, tuple[float, float]]


def apply_batch_udf(
    batch_fn: Callable[[Features], pa.Array], return_type: str, *extra_cols: str
) -> Column:
    """Apply `batch_fn` as an Arrow UDF. Only the 41 features and `extra_cols` leave the JVM."""
    input_cols = (*MODEL_INPUTS, *extra_cols)

    @F.arrow_udf(return_type)
    def apply_model(*columns: pa.Array) -> pa.Array:
        return batch_fn(dict(zip(input_cols, columns)))

    return apply_model(*input_cols)


def scale_inputs(features: Features, scaling: Scaling) -> Inputs:
    """Return the 41 model inputs in order, with numeric features scaled and NaN where missing."""
    inputs = {
        name: features[name] if name in CATEGORICAL else np.asarray(features[name])
        for name in MODEL_INPUTS
    }
    for name, (mean, divisor) in scaling.items():
        inputs[name] = np.where(
            np.isinf(inputs[name]), np.nan, (inputs[name] - mean) / divisor
        )
    return inputs


def nan_to_null(values: np.ndarray) -> pa.Array:
    return pa.array(values, from_pandas=True)


def to_fixed_length_lists(values: pa.Array, length: int) -> pa.Array:
    """Group consecutive values into lists of `length` elements."""
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, length), values)


def serialize_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as one binary value, which Spark transfers much faster than an array."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, float).ravel())
    blobs = pa.Array.from_buffers(
        pa.binary(8 * matrix.shape[1]), len(matrix), [None, buffer]
    )
    return blobs.cast(pa.binary())


def deserialize_matrix(blobs: pa.Array, width: int) -> np.ndarray:
    """Deserialize the output of `serialize_matrix` into a matrix with `width` columns."""
    if not len(blobs):
        return np.zeros((0, width))
    blobs = blobs.cast(pa.binary(8 * width))
    values = np.frombuffer(
        blobs.buffers()[1], float, len(blobs) * width, 8 * width * blobs.offset
    )
    return values.reshape(-1, width)


class TermWeights:
    """Computes several weighted sums of a record's terms at once, such as one per hidden unit."""

    def __init__(self, weights: Mapping[str, float | Sequence[float]]):
        self.bias = np.reshape(weights[BIAS], (-1, 1)).astype(float)
        self.categories, self.columns = {}, {}
        for name in MODEL_INPUTS:
            terms = [name]
            if name in CATEGORICAL:
                terms = [term for term in weights if term.startswith(f"{name}=")]
                self.categories[name] = pa.array(
                    [t[len(name) + 1 :] for t in terms], pa.string()
                )
            # Null and unknown categories map to the trailing column of zeros.
            columns = [
                *(np.ravel(weights[term]) for term in terms),
                np.zeros(len(self.bias)),
            ]
            self.columns[name] = np.column_stack(columns)

    def contribution(self, feature: str, inputs: Inputs) -> np.ndarray:
        """Return one feature's contribution to each weighted sum."""
        values = inputs[feature]
        if feature not in self.categories:
            return self.columns[feature][:, :1] * np.asarray(values, float)
        vocabulary = self.categories[feature]
        strings = (
            values if isinstance(values, pa.Array) else pa.array(values, pa.string())
        )
        indices = pc.index_in(strings, vocabulary).fill_null(len(vocabulary))
        return np.take(self.columns[feature], indices.to_numpy(), axis=1)

    def sums(self, inputs: Inputs) -> np.ndarray:
        sums = np.repeat(self.bias, len(inputs[MODEL_INPUTS[0]]), axis=1)
        for name in MODEL_INPUTS:
            sums += self.contribution(name, inputs)
        return sums


class MatrixNetwork:
    """A network with one hidden layer. It also serves as an example of a custom `Predictor`."""

    def __init__(self, weights: Mapping[str, Sequence[float]]):
        self.hidden = TermWeights(weights)
        self.output = list(weights[OUTPUT])
        self.output_bias = weights[OUTPUT_BIAS][0]

    def margins(self, inputs: Inputs) -> np.ndarray:
        return self.margins_of_sums(self.hidden.sums(inputs))

    def margins_of_sums(self, pre_activations: np.ndarray) -> np.ndarray:
        """Apply ReLU and the output layer. NaN from a missing input propagates to the margin."""
        activations = np.maximum(pre_activations, 0)
        return sum(
            (x * weight for x, weight in zip(activations, self.output)),
            self.output_bias,
        )

    def predict(self, inputs: pd.DataFrame) -> pd.DataFrame:
        return _margins_to_predictions(self.margins(inputs))


class MatrixLinear:
    """A linear model that implements `Predictor`."""

    def __init__(self, weights: Mapping[str, float]):
        self.weights = TermWeights(weights)

    def predict(self, inputs: pd.DataFrame) -> pd.DataFrame:
        return _margins_to_predictions(self.weights.sums(inputs)[0])


def _margins_to_predictions(margins: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({PREDICTION: np.where(np.isnan(margins), np.nan, margins > 0)})
