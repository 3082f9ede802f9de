"""Vector validation and double-precision cosine similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUES_PER_CHUNK = 1 << 16


def is_valid_vector(vector: Column | str) -> Column:
    """Return false for a vector that is null, empty, zero, or has a null or non-finite component."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


class VectorMatrix:
    """A dense matrix built from a column of valid vectors. Shorter vectors are zero-padded."""

    def __init__(
        self, column: pa.Array | pa.ChunkedArray, dimensions: int | None = None
    ):
        lengths = pc.list_value_length(column).to_numpy()
        values = np.zeros((len(lengths), dimensions or lengths.max()))
        values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        # Scaling by a power of two preserves cosines and avoids overflow or underflow in the norms.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.values, self.values))

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: VectorMatrix, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarity of each row pair. Results do not depend on row position."""
        dots = np.empty(len(rows))
        chunk_size = _VALUES_PER_CHUNK // self.values.shape[1] + 1
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            left = self.values.take(rows[chunk], 0)
            right = other.values.take(other_rows[chunk], 0)
            dots[chunk] = np.einsum("ij,ij->i", left, right)
        return dots / (self.norms[rows] * other.norms[other_rows])
