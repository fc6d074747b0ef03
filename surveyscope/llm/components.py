"""Connected components of a link table, and links reduced within a task."""

from __future__ import annotations

import numpy as np

from surveyscope.operators.components import components

__all__ = ["components", "spanning"]


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the links (a, b) to one per node: to the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    low = np.arange(len(nodes))
    while len(x):
        least = np.minimum(low[x], low[y])
        np.minimum.at(low, low[x], least)
        np.minimum.at(low, low[y], least)
        while not np.array_equal(low, jump := low[low]):
            low = jump
        apart = low[x] != low[y]
        x, y = x[apart], y[apart]
    moved = low != np.arange(len(nodes))
    return nodes[moved], nodes[low[moved]]
