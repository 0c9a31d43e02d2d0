"""Array-based binary decision trees with vectorised traversal.

Features are compared in single precision, so rounding noise in an upstream aggregate cannot
change a prediction.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from tripcast.kernels.blocks import SparseBlock, flat_view, gather

# Rows per traversal chunk, sized to fit in the CPU cache.
_CHUNK_ROWS = 8192


class Tree(NamedTuple):
    """A binary tree stored as parallel arrays indexed by node, with the root at index 0.

    A row goes to ``child``, or to ``child + 1`` if its value in ``slot`` exceeds ``threshold``.
    A leaf is its own child and has an infinite threshold.
    """

    slot: np.ndarray
    threshold: np.ndarray
    child: np.ndarray

    @classmethod
    def root(cls) -> Self:
        """Create a tree with a single leaf."""
        return cls(np.zeros(1, int), np.full(1, np.inf), np.zeros(1, int))

    def split(
        self, leaves: np.ndarray, slots: np.ndarray, thresholds: np.ndarray
    ) -> Self:
        """Return a new tree with two children appended for each of ``leaves``, in order."""
        new_nodes = len(self.child) + np.arange(2 * len(leaves))
        slot, threshold, child = map(
            np.append, self, (0 * new_nodes, new_nodes + np.inf, new_nodes)
        )
        slot[leaves], threshold[leaves], child[leaves] = (
            slots,
            thresholds,
            new_nodes[::2],
        )
        return type(self)(slot, threshold, child)

    def splits_by_depth(self) -> list[np.ndarray]:
        """Return the internal nodes at each depth, starting from the root."""
        levels, nodes = [], np.zeros(1, int)
        while len(nodes := nodes[self.child[nodes] != nodes]):
            levels.append(nodes)
            nodes = np.concatenate([self.child[nodes], self.child[nodes] + 1])
        return levels

    def leaves_of(
        self, matrix: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index for each of ``rows`` (all rows by default).

        ``matrix`` must have a column for every slot.
        """
        values, row_stride, slot_stride = flat_view(matrix)
        row_offsets = (np.arange(len(matrix)) if rows is None else rows) * row_stride
        leaves = np.zeros(len(row_offsets), int)
        slot_offsets = self.slot * slot_stride
        depth = len(self.splits_by_depth())
        step = self._step(matrix.dtype)
        for start in range(0, len(leaves), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            node = leaves[chunk]
            for _ in range(depth):
                positions = gather(slot_offsets, node)
                positions += row_offsets[chunk]
                node = step(node, gather(values, positions))
            leaves[chunk] = node
        return leaves

    def _step(self, dtype: np.dtype) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps nodes and their split feature values to child nodes."""
        if dtype != np.uint8:
            return lambda node, value: gather(self.child, node) + (
                value > gather(self.threshold, node)
            )
        # A bin index above the threshold overflows the low byte and carries into the child index.
        packed_nodes = (
            (self.child << 8) + 255 - np.minimum(self.threshold, 255).astype(int)
        )
        return lambda node, value: (gather(packed_nodes, node) + value) >> 8


def find_leaves(trees: Sequence[Tree], block: SparseBlock) -> Iterator[np.ndarray]:
    """Yield one array per tree containing the leaf index of each row."""
    if not trees:
        return
    slots = np.unique(np.concatenate([tree.slot for tree in trees]))
    matrix = block.dense(slots, np.float32)
    for tree in trees:
        yield tree._replace(slot=np.searchsorted(slots, tree.slot)).leaves_of(matrix)
