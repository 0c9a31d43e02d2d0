"""Convert blocks of vectors between Arrow and NumPy."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


class SparseBlock(NamedTuple):
    """The non-zero entries of ``n_rows`` sparse vectors in COO format, ordered by row."""

    n_rows: int
    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.Array | pa.ChunkedArray) -> Self:
        """Read a column of sparse vectors, each a list of structs or a struct of two lists."""
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        if pa.types.is_struct(vectors.type):
            lists, values = vectors.flatten()
            fields = lists.flatten(), values.flatten()
        else:
            lists, fields = vectors, vectors.flatten().flatten()
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        slot, value = (field.to_numpy() for field in fields)
        row = np.repeat(np.arange(len(vectors)), lengths)
        non_zero = value != 0
        return cls(len(vectors), row[non_zero], slot[non_zero], value[non_zero])

    def dense(self, slots: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Return a dense matrix with one column for each of ``slots``."""
        column_by_slot = np.full(
            max(self.slot.max(initial=0), slots.max(initial=0)) + 1, -1
        )
        column_by_slot[slots] = np.arange(len(slots))
        column = column_by_slot[self.slot]
        mask = column >= 0
        matrix = np.zeros((self.n_rows, len(slots)), dtype)
        matrix[self.row[mask], column[mask]] = self.value[mask]
        return matrix


def gather(values: np.ndarray, indices: np.ndarray, axis: int = 0) -> np.ndarray:
    """Select rows or columns. ``indices`` must be in range; bounds checks are skipped for speed."""
    return values.take(indices, axis=axis, mode="clip")


def flat_view(matrix: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Return the matrix flattened in memory order, with its row and column strides in elements."""
    if matrix.flags.f_contiguous:
        return matrix.T.ravel(), 1, len(matrix)
    return matrix.ravel(), matrix.shape[1], 1


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
