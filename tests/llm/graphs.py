"""Brute-force reference implementation of connected components."""

import numpy as np


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest reachable node index for each node of a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
