"""Compare shallow-tree scoring, which evaluates all splits at once, with node-by-node traversal."""

import numpy as np
import pytest

from staytrail.functions.matrices import SparseRows
from staytrail.models import shallow
from staytrail.models.trees import find_leaves, grow_tree


@pytest.mark.parametrize("depth", [0, 1, 6, 30])
def test_leaf_lookup_matches_traversal_and_falls_back_only_for_deep_trees(
    monkeypatch, depth
):
    rng = np.random.default_rng(6)
    indices = np.arange(5) * 3 + rng.integers(0, 3, (2000, 5))
    rows = SparseRows(indices, rng.integers(-3, 4, (2000, 5)).astype(float))
    trees = [
        grow_tree(rows, np.eye(2)[rng.integers(0, 2, 2000)], 15, depth, rng)
        for _ in range(4)
    ]
    traversal_calls = []
    monkeypatch.setattr(
        shallow,
        "find_leaves",
        lambda *args: traversal_calls.append(args) or find_leaves(*args),
    )
    for batch in (rows, rows.take(slice(1)), rows._replace(values=rows.values / 2)):
        np.testing.assert_array_equal(
            list(shallow.find_shallow_leaves(trees, batch)), find_leaves(trees, batch)
        )
    assert bool(traversal_calls) == (depth == 30)
