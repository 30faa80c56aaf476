"""Helpers for slicing and regrouping a task's Arrow batches and computing list offsets."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def chunks(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of about `limit`, never splitting a value."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy() + 1, dtype=np.int64) // limit
    for start, end in pairwise([*find_group_starts(chunk_ids), len(values)]):
        yield values[start:end]


def iter_text_chunks(
    batches: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield a task's texts in chunks of about `limit` bytes to bound memory usage."""
    for texts in batches:
        yield from chunks(texts, pc.binary_length(texts), limit)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows sorted by `keys` into tables that contain only complete groups.

    Each table is yielded with its group start offsets. Unlike a grouped map, this lets one
    vectorised call process thousands of small groups.
    """
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        starts = find_group_starts(*(table[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        pending = table.slice(starts[-1])
    if pending is not None:
        yield pending, np.zeros(1, np.int64)


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column changes value."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def binary_array_to_matrix(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a matrix serialized by `matrix_to_binary_array`."""
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their byte offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
