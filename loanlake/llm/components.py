"""Groups of linked rows inside one task; ``connected_components`` joins them across tasks."""

from __future__ import annotations

import numpy as np


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[i]`` and ``b[i]`` for all i.

    ``labels[x]`` is the smallest member known of x's group; the result has
    the same form and may reuse its memory.  Inside one task, this turns any number of links into at
    most one link per node."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, up := labels[labels]):
            labels = up
