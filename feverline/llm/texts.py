"""Flat-array utilities for vectorized text processing on Arrow batches."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 2048


class Words(NamedTuple):
    """Words split on ASCII whitespace, in order, with source text indices and per-text counts."""

    values: pa.Array
    owners: np.ndarray
    per_text: np.ndarray


class Texts:
    """Non-null byte strings stored contiguously: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, array: pa.Array):
        self.array = array.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = self.array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * self.array.offset
        )
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.array)

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[Self]:
        """Yield slices of whole texts up to ``max_bytes``. A larger text gets its own slice."""
        start = 0
        while start < len(self):
            end = (
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1
            )
            count = int(np.clip(end - start, 1, SLICE_ROWS))
            yield Texts(self.array.slice(start, count))
            start += count

    def words(self, lower: bool = False) -> Words:
        """Split all texts into words, optionally lowercasing ASCII letters."""
        strings = self.array.view(pa.large_string())
        parts = pc.ascii_split_whitespace(pc.ascii_lower(strings) if lower else strings)
        values = parts.flatten().view(pa.large_binary())
        non_empty = pc.greater(pc.binary_length(values), 0)
        text_indices = pc.list_parent_indices(parts).filter(non_empty).to_numpy()
        return Words(
            values.filter(non_empty),
            text_indices,
            np.bincount(text_indices, minlength=len(self)),
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def join_with_offsets(values: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Join byte strings with ``separator`` and return the result with their start offsets."""
    separator_scalar = pa.scalar(separator, values.type)
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays([0, len(values)], values), separator_scalar
    )
    return joined[0].as_py(), sizes_to_offsets(
        pc.binary_length(values).to_numpy() + len(separator)
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``values``, split at the given element offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
