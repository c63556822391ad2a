"""Leaf lookup for ensembles of shallow trees that share a few split thresholds, such as boosted trees."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np

from staytrail.functions.matrices import SparseRows
from staytrail.models.trees import Tree, find_leaves

# Up to this tree size, a node ID fits in a byte and evaluating every split is faster than traversing the tree.
_MAX_NODES = 2**8


def find_shallow_leaves(
    trees: Sequence[Tree], rows: SparseRows
) -> Iterator[np.ndarray]:
    """Return the same leaves as ``find_leaves``, evaluating each distinct (feature, threshold) split only once."""
    if any(len(tree.feature) > _MAX_NODES for tree in trees):
        return iter(find_leaves(trees, rows))
    num_rows = len(rows.values)
    is_nonzero = rows.values != 0
    order = np.argsort(rows.indices[is_nonzero])
    features = rows.indices[is_nonzero][order]
    values = rows.values[is_nonzero][order]
    row_ids = is_nonzero.nonzero()[0][order]

    @cache
    def goes_right(feature: int, threshold: float) -> np.ndarray:
        entries = slice(
            *features.searchsorted(np.array([feature, feature + 1], features.dtype))
        )
        above_threshold = np.full(num_rows, threshold < 0, np.uint8)
        above_threshold[row_ids[entries]] = values[entries] > threshold
        return above_threshold

    return (
        np.broadcast_to(_find_subtree_leaves(tree, 0, goes_right), num_rows).astype(int)
        for tree in trees
    )


def _find_subtree_leaves(
    tree: Tree, node: int, goes_right: Callable[[int, float], np.ndarray]
) -> np.ndarray:
    """Return each row's leaf ID in the subtree rooted at ``node``."""
    if tree.feature[node] < 0:
        return np.array([node], np.uint8)
    left, right = (
        _find_subtree_leaves(tree, tree.left[node] + offset, goes_right)
        for offset in (0, 1)
    )
    return left ^ (left ^ right) * goes_right(tree.feature[node], tree.threshold[node])
