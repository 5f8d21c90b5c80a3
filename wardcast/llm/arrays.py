"""Ragged NumPy array helpers and Arrow conversions for code that runs on executors.

A ragged array is a flat values array plus ``offsets``: item ``i`` is ``values[offsets[i] : offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent item, given the item lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values from ``starts[i]`` in increments of ``step``."""
    offsets = lengths_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def split_offsets(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return the offsets after splitting each item into chunks of at most ``max_length``. Empty items are dropped."""
    return np.append(
        concat_ranges(offsets[:-1], -(-np.diff(offsets) // max_length), max_length),
        offsets[-1],
    )


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from its predecessor."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each position."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of items with a total size of at most ``max_size``. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Apply ``slice_by_size`` to the byte lengths of binary texts."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def release_freed_memory() -> None:
    """Return memory cached by the Arrow and libc allocators to the OS, so idle workers do not hold executor memory."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches so that the ``text`` column of each holds at most about ``max_bytes``."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_bytes(batch["text"], max_bytes)
    )
    release_freed_memory()


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert binary texts to a list of bytes, treating nulls as empty."""
    return texts.fill_null(b"").to_numpy(zero_copy_only=False).tolist()


def unpack_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of binary texts, treating nulls as empty."""
    texts = texts.fill_null(b"").cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into an Arrow binary array with one value per item."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array with one list per item."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Combine ragged arrays that share the same offsets into one list of structs per item."""
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
    )


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list column."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an integer list column to a matrix, truncating or zero-padding each row to ``width``."""
    values, offsets = flatten(vectors)
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix
