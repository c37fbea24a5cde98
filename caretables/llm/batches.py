"""Split a task's stream of Arrow batches into size-bounded chunks, and convert arrays to and from NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text to process per batch, small enough for the derived arrays to fit in the CPU cache.
TARGET_BATCH_BYTES = 1 << 19


def iter_slices_by_size(
    texts: pa.Array, target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` each. A longer text is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    return iter_equal_runs(end_offsets // target_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_slices_by_size`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices_by_size(batch["text"], target_bytes)
    )


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if start < end)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, min_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``column`` into whole groups: one per batch, or enough to reach ``min_bytes``."""
    buffer, buffered_bytes, current_key = [], 0, None
    for batch in batches:
        group_keys = batch[column].to_numpy()
        for run in iter_equal_runs(group_keys):
            if (
                buffer
                and group_keys[run.start] != current_key
                and buffered_bytes >= min_bytes
            ):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[run])
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            current_key = group_keys[run.start]
    if buffer:
        yield pa.concat_batches(buffer)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive ranges to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a 64-bit integer matrix to Arrow lists, reinterpreting the values as signed."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert the output of ``to_list_array`` back to a matrix, reinterpreting the values as unsigned."""
    return list_array.flatten().to_numpy().view(np.uint64).reshape(len(list_array), -1)
