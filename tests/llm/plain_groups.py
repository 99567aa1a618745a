"""Brute-force connected components."""

import numpy as np


def find_connected_components(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum ID in each node's component, given a symmetric adjacency matrix."""
    labels = np.array(ids)
    while True:
        next_labels = np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        )
        if (next_labels == labels).all():
            return labels.tolist()
        labels = next_labels
