"""Test batch traversal of deep trees."""

import numpy as np

from staytrail.functions.matrices import SparseRows
from staytrail.models.trees import find_leaves, grow_tree


def test_traversal_deduplicates_rows_and_returns_leaf_per_input_row(monkeypatch):
    rng = np.random.default_rng(7)
    rows = SparseRows(
        np.arange(3) * 2 + rng.integers(0, 2, (3000, 3)),
        rng.integers(-1, 2, (3000, 3)) * 1.0,
    )
    tree = grow_tree(
        rows, np.eye(2)[rng.integers(0, 2, 3000)], width=6, depth=30, random=rng
    )

    def find_expected_leaf(indices, values):
        row, node = dict(zip(indices, values)), 0
        while tree.feature[node] >= 0:
            node = tree.left[node] + (
                row.get(tree.feature[node], 0) > tree.threshold[node]
            )
        return node

    batch_sizes = []
    original_compact = SparseRows.compact
    monkeypatch.setattr(
        SparseRows,
        "compact",
        lambda batch: batch_sizes.append(len(batch.values)) or original_compact(batch),
    )
    assert list(find_leaves([tree], rows)[0]) == list(map(find_expected_leaf, *rows))
    assert sum(batch_sizes) == 6**3
