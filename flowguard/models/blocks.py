"""Training records as blocks: NumPy matrices that a task can reuse without repeated conversion.

A block has one column per record. Its rows hold the numeric features, the model term indices of
the three categorical features, the target, the fold, and the margin contribution of terms outside
the model.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.models.matrices import Scaling, serialize_matrix, deserialize_matrix
from flowguard.schema import CATEGORICAL, MODEL_INPUTS, NUMBER_INPUTS
from flowguard.tasks import ship_module_to_executors

ship_module_to_executors(__name__)

# Small enough for a block's working set to fit in the CPU cache.
BLOCK_RECORDS = 2_048

BLOCK_FIELDS = (*MODEL_INPUTS, "target", "fold", "joined_weight")
NUMERIC_SLICE = slice(len(NUMBER_INPUTS))
CATEGORY_SLICE = slice(len(NUMBER_INPUTS), len(MODEL_INPUTS))
TARGET, FOLD, JOINED_WEIGHT = range(len(MODEL_INPUTS), len(BLOCK_FIELDS))

# Number of terms present in every record: the bias and the numeric features.
DENSE_INPUTS = 1 + len(NUMBER_INPUTS)


def pack(
    examples: DataFrame, terms: Sequence[str], classes: Sequence = (0, 1)
) -> DataFrame:
    """Serialize each record as a block column. Expects complete records with `target` in `classes`.

    A category with no term gets index `len(terms)`. A missing `fold` or `joined_weight` column
    defaults to 0. Each row holds one record because Spark puts thousands of rows in an Arrow batch,
    so storing a whole block per row would deliver a partition in a few oversized batches.
    """
    known_terms = pa.array(terms)
    class_labels = pa.array(classes)

    def encode_field(batch: pa.RecordBatch, name: str) -> pa.Array:
        if name == "target":
            return pc.index_in(batch[name], class_labels)
        if name not in CATEGORICAL:
            return batch[name]
        term = pc.binary_join_element_wise(name, batch[name].cast(pa.string()), "=")
        return pc.index_in(term, known_terms).fill_null(len(known_terms))

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.array(
                [np.asarray(encode_field(batch, name)) for name in BLOCK_FIELDS], float
            )
            yield pa.record_batch({"record": serialize_matrix(matrix.T)})

    defaults = {
        name: F.lit(0) for name in BLOCK_FIELDS[FOLD:] if name not in examples.columns
    }
    return (
        examples.withColumns(defaults)
        .select(*BLOCK_FIELDS)
        .mapInArrow(serialize_batches, "record binary")
    )


def unpack_blocks(batch: pa.RecordBatch) -> list[np.ndarray]:
    records = deserialize_matrix(batch["record"], len(BLOCK_FIELDS))
    return [
        chunk.T.copy()
        for chunk in np.array_split(records, len(records) // BLOCK_RECORDS + 1)
    ]


def scale(block: np.ndarray, scaling: Scaling) -> np.ndarray:
    means, divisors = np.array([scaling.get(name, (0, 1)) for name in BLOCK_FIELDS]).T
    return (block - means[:, None]) / divisors[:, None]


def term_inputs(block: np.ndarray, num_terms: int) -> np.ndarray:
    """Build a row for each of the first `num_terms` terms: bias, numeric, then one-hot features."""
    numeric_features = block[NUMERIC_SLICE]
    num_records = block.shape[1]
    # Categories outside those terms are written to an extra row, which is then dropped.
    inputs = np.zeros((num_terms + 1, num_records))
    inputs[0] = 1
    inputs[1 : len(numeric_features) + 1] = numeric_features
    inputs[
        np.minimum(block[CATEGORY_SLICE].astype(int), num_terms), np.arange(num_records)
    ] = 1
    return inputs[:num_terms]
