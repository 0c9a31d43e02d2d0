"""Connected components for a single batch of edges."""

import numpy as np


def contract_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its component's minimum node."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_child = parent != np.arange(len(nodes))
    return [nodes[is_child], nodes[parent[is_child]]]
