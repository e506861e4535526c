"""Ragged arrays stored in a flat buffer for vectorized NumPy and Arrow operations."""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PARTS_AT_ONCE = 1 << 20


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array) -> "Ragged":
        """Build a ragged array of bytes from an Arrow string or binary array."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, array: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow array of numeric lists."""
        bounds = array.offsets.to_numpy()
        return cls(array.flatten().to_numpy(), bounds - bounds[0])

    @classmethod
    def of_slices(
        cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Ragged":
        """Build a ragged array with one row per slice of ``values``."""
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        return cls(
            values[
                np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])
            ],
            bounds,
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.arange(len(self.bounds) - 1).repeat(self.lengths)

    def rows(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def as_binary(self) -> pa.Array:
        """Return the byte rows as a zero-copy Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.bounds)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def as_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.bounds, self.values)

    def map_distinct(self, func: Callable[["Ragged"], "Ragged"]) -> "Ragged":
        """Apply a row-wise function to byte rows, evaluating each distinct row only once."""
        encoded = self.as_binary().dictionary_encode()
        return self.of_lists(
            func(self.of_bytes(encoded.dictionary)).as_lists().take(encoded.indices)
        )

    def map_parts(
        self, is_boundary: np.ndarray, func: Callable[["Ragged"], "Ragged"]
    ) -> "Ragged":
        """Split byte rows at the marked boundaries, apply ``func`` to the parts and concatenate the results per row.

        Parts are deduplicated and processed in batches of at most ``PARTS_AT_ONCE``, regardless of row length.
        """
        is_boundary[self.bounds] = True
        part_bounds = np.flatnonzero(is_boundary)
        first_part_indices = part_bounds.searchsorted(self.bounds)
        results = []
        bounds = np.zeros_like(self.bounds)
        for start in range(0, len(part_bounds), PARTS_AT_ONCE):
            mapped = type(self)(
                self.values, part_bounds[start : start + PARTS_AT_ONCE + 1]
            ).map_distinct(func)
            results.append(mapped.values)
            bounds += mapped.bounds.take(first_part_indices - start, mode="clip")
        return type(self)(np.concatenate(results), bounds)
