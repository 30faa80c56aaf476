"""Test that tasks receive packed training records intact and in small batches."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowguard.models.blocks import FOLD, pack, unpack_blocks
from flowguard.models.matrices import serialize_matrix, deserialize_matrix
from flowguard.sources.storage import cached
from flowguard.tasks import sum_over_partitions
from tests.rows import record


def test_large_partition_is_processed_in_small_batches(spark):
    def compute_batch_stats(batches):
        max_batch_bytes = fold_sum = 0
        for batch in batches:
            max_batch_bytes = max(max_batch_bytes, batch.nbytes)
            fold_sum += sum(block[FOLD].sum() for block in unpack_blocks(batch))
        return np.array([max_batch_bytes, fold_sum])

    literal_columns = {
        name: F.lit(value) for name, value in (record() | {"target": 1}).items()
    }
    examples_df = spark.range(0, 60_000, 1, 1).toDF("fold").withColumns(literal_columns)
    with cached(pack(examples_df, ["bias"])) as packed_df:
        max_batch_bytes, fold_sum = sum_over_partitions(
            packed_df, compute_batch_stats, (2,)
        )
    assert fold_sum == sum(range(60_000))
    assert max_batch_bytes < 4 << 20


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()], ids=str)
def test_serialized_matrix_slices_round_trip(kind):
    matrix = np.arange(15.0).reshape(3, 5).T
    serialized = serialize_matrix(matrix).cast(kind)
    for row_slice in (slice(None), slice(2, 4), slice(0)):
        assert np.array_equal(
            deserialize_matrix(serialized[row_slice], 3), matrix[row_slice]
        )
