"""Decision tree routines that run within a task: leaf lookup, and level-wise growth of a subtree until it is pure."""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from staytrail.functions.matrices import SparseRows

# Traversal processes rows in dense batches of at most this many values, regardless of the number of features.
_MAX_DENSE_VALUES = 2**21

# Rows that reach a leaf stay on it, and are dropped from the active set once per this many levels.
_LEVELS_PER_SWEEP = 4


class Tree(NamedTuple):
    """Parallel arrays indexed by node ID, root first. Leaves have feature -1, and the right child is ``left + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray
    decrease: np.ndarray | None = None

    def leaves_of(self, rows: SparseRows) -> np.ndarray:
        """Return the leaf ID for each row."""
        return find_leaves([self], rows)[0]

    def grafted(self, subtrees: Mapping[int, "Tree"]) -> "Tree":
        """Return a copy with each of the given leaves replaced by its subtree. ``decrease`` is dropped."""
        trees = [self, *subtrees.values()]
        sizes = [len(tree.feature) for tree in trees]
        feature, threshold, left, prediction = map(
            np.concatenate, zip(*[tree[:4] for tree in trees])
        )
        roots = _start_offsets(np.array(sizes))
        arrays = feature, threshold, left + roots.repeat(sizes), prediction
        for array in arrays:
            array[list(subtrees)] = array[roots[1:]]
        return Tree(*arrays)


class ParsedTree(NamedTuple):
    """A parsed MLlib tree, with the node IDs and depths of its leaves from left to right."""

    tree: Tree
    leaves: list[int]
    depths: list[int]


def parse_debug_string(debug_string: str) -> list[ParsedTree]:
    """Parse the trees in an ensemble's ``toDebugString``, the only view of their structure in MLlib's Python API."""
    return [_parse_tree(tree_text) for tree_text in debug_string.split("  Tree ")[1:]]


def find_leaves(trees: Sequence[Tree], rows: SparseRows) -> np.ndarray:
    """Return the leaf ID for each tree and row.

    Rows are deduplicated and traversed in sorted order, so adjacent rows find most of their nodes in the CPU cache.
    """
    order = np.lexsort([*rows.values.T[::-1], *rows.indices.T[::-1]])
    sorted_rows = rows.take(order)
    is_first = np.ones(len(order), bool)
    inverse = np.zeros(len(order), int)
    is_first[1:] = np.logical_or(
        *[(array[1:] != array[:-1]).any(axis=1) for array in sorted_rows]
    )
    inverse[order] = np.cumsum(is_first) - 1
    return _traverse_trees(trees, sorted_rows.take(is_first)).take(inverse, axis=1)


def weighted_gini_impurity(weights: np.ndarray) -> np.ndarray:
    """Return each node's Gini impurity times its weight, given the two class weights along the last axis."""
    return (
        2
        * weights[..., 0]
        * weights[..., 1]
        / np.maximum(weights[..., 0] + weights[..., 1], 1e-12)
    )


def grow_tree(
    rows: SparseRows,
    weights: np.ndarray,
    width: int,
    depth: int,
    random: np.random.Generator,
) -> Tree:
    """Grow a tree on rows with the given ``weights`` for class 0 and class 1.

    Each node uses the best split among ``sqrt(width)`` randomly sampled features. If all of them are constant in the
    node, sampling continues, so a leaf is impure only at the maximum ``depth`` or when its rows are identical.
    """
    num_rows = len(weights)
    tree = Tree(
        np.full(2 * num_rows, -1),
        np.zeros(2 * num_rows),
        np.zeros(2 * num_rows, int),
        *np.zeros((2, 2 * num_rows))
    )
    class_weights = np.ascontiguousarray(weights.T)
    columns = _Columns.of(rows)
    goes_right = np.zeros(num_rows, bool)
    # Track the rows that reach the current level, and each row's node index within that level.
    active_rows, node, level_start, num_nodes = (
        np.arange(num_rows),
        np.zeros(num_rows, int),
        0,
        1,
    )
    for level in range(depth + 1):
        totals = _sum_weights_by_group(
            node, class_weights.take(active_rows, axis=1), num_nodes - level_start
        )
        tree.share[level_start:num_nodes] = totals[1] / totals.sum(axis=0)
        has_zeros = columns.size < np.bincount(node)[columns.owner]
        splittable = np.flatnonzero(
            (totals > 0).all(axis=0)[columns.owner] & (has_zeros | columns.unequal())
        )
        if level == depth or not len(splittable):
            break
        splittable = splittable[
            _stable_argsort(
                columns.owner[splittable] * width + columns.feature[splittable]
            )
        ]
        sampled = splittable[
            np.sort(_sample_features(columns.owner[splittable], width, random))
        ]
        best, threshold, decrease = _find_best_splits(
            columns.take(sampled), has_zeros[sampled], class_weights, totals, random
        )
        split_columns = columns.take(sampled[best])
        parents = level_start + split_columns.owner
        left = np.full(num_nodes - level_start, -1)
        left[split_columns.owner] = 2 * np.arange(len(parents))
        tree.feature[parents], tree.threshold[parents], tree.decrease[parents] = (
            split_columns.feature,
            threshold,
            decrease,
        )
        tree.left[parents] = num_nodes + left[split_columns.owner]

        still_active = np.flatnonzero(left[node] >= 0)
        active_rows = active_rows[still_active]
        node = node[still_active]
        goes_right[active_rows] = (tree.threshold[level_start:num_nodes] < 0)[node]
        goes_right[split_columns.row] = split_columns.values[
            split_columns.rank
        ] > threshold.repeat(split_columns.size)
        node = left[node] + goes_right[active_rows]
        columns = columns.divided(splittable, left, goes_right)
        level_start, num_nodes = num_nodes, num_nodes + 2 * len(parents)
    return Tree(*[array[:num_nodes] for array in tree])


class _Columns(NamedTuple):
    """Sparse feature columns for one tree level. A *column* is one ``feature`` within one node, its ``owner``.

    Each column stores ``size`` non-zero entries ordered by ``row``, each encoded as its ``rank`` among the distinct
    ``values``. Columns are propagated from level to level, so only the sampled ones need to be sorted.
    """

    owner: np.ndarray
    feature: np.ndarray
    size: np.ndarray
    row: np.ndarray
    rank: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows) -> "_Columns":
        """Build the columns of the root node."""
        entries = np.flatnonzero(rows.values)
        entries = entries[_stable_argsort(rows.indices.take(entries).astype(int))]
        feature, size = np.unique(rows.indices.take(entries), return_counts=True)
        values = np.unique(np.append(rows.values, 0.0))
        rank = values.searchsorted(rows.values.take(entries)).astype(np.int32)
        return cls(
            np.zeros(len(size), int),
            feature,
            size,
            entries // rows.values.shape[1],
            rank,
            values,
        )

    def unequal(self) -> np.ndarray:
        """Return whether each column has more than one distinct non-zero value."""
        starts = _start_offsets(self.size)
        return np.minimum.reduceat(self.rank, starts) < np.maximum.reduceat(
            self.rank, starts
        )

    def take(self, indices: np.ndarray) -> "_Columns":
        size = self.size[indices]
        entries = np.arange(size.sum()) + (
            _start_offsets(self.size)[indices] - _start_offsets(size)
        ).repeat(size)
        return self._listing(self.owner[indices], self.feature[indices], size, entries)

    def divided(
        self, indices: np.ndarray, left: np.ndarray, goes_right: np.ndarray
    ) -> "_Columns":
        """Partition the columns at ``indices`` between child nodes, given the ``left`` child of each node."""
        column_mask = np.zeros(len(self.size), bool)
        column_mask[indices] = True
        entry_mask = column_mask.repeat(self.size)
        is_right = goes_right[self.row]
        entries = np.append(
            np.flatnonzero(entry_mask & ~is_right),
            np.flatnonzero(entry_mask & is_right),
        )
        num_right = np.add.reduceat(is_right, _start_offsets(self.size), dtype=np.int32)
        size = np.append(self.size - num_right, num_right)
        node_ids = np.append(left[self.owner], left[self.owner] + 1)
        non_empty = np.flatnonzero(np.tile(column_mask, 2) & (size > 0))
        return self._listing(
            node_ids[non_empty],
            np.tile(self.feature, 2)[non_empty],
            size[non_empty],
            entries,
        )

    def _listing(
        self,
        node_ids: np.ndarray,
        feature: np.ndarray,
        size: np.ndarray,
        entries: np.ndarray,
    ) -> "_Columns":
        return _Columns(
            node_ids, feature, size, self.row[entries], self.rank[entries], self.values
        )


def _parse_tree(tree_text: str) -> ParsedTree:
    lines = re.findall(
        r"(?m)^ {4}( *)(?:If \(feature (\d+) <= (\S+)\)|Predict: (\S+))", tree_text
    )
    num_nodes, stack, next_id = len(lines), [0], 1
    parsed = ParsedTree(
        Tree(
            np.full(num_nodes, -1),
            np.zeros(num_nodes),
            np.zeros(num_nodes, int),
            np.zeros(num_nodes),
        ),
        [],
        [],
    )
    for indent, feature, threshold, prediction in lines:
        node = stack.pop()
        if feature:
            parsed.tree.feature[node], parsed.tree.threshold[node] = int(
                feature
            ), float(threshold)
            parsed.tree.left[node] = next_id
            stack += [next_id + 1, next_id]
            next_id += 2
        else:
            parsed.tree.share[node] = float(prediction)
            parsed.leaves.append(node)
            parsed.depths.append(len(indent))
    return parsed


def _traverse_trees(trees: Sequence[Tree], rows: SparseRows) -> np.ndarray:
    thresholds = [np.where(tree.feature < 0, np.inf, tree.threshold) for tree in trees]
    left_children = [
        np.where(tree.feature < 0, np.arange(len(tree.left)), tree.left)
        for tree in trees
    ]
    leaves = np.zeros((len(trees), len(rows.values)), int)
    for batch in _dense_slices(rows, 0, len(rows.values)):
        feature_ids, dense = rows.take(batch).compact()
        batch_size = len(dense)
        # Values are in column-major order. Features absent from the batch share the trailing block of zeros.
        values = np.append(dense.T, np.zeros(batch_size))
        offsets = np.full(feature_ids.max(initial=0) + 2, dense.size)
        offsets[feature_ids] = np.arange(len(feature_ids)) * batch_size
        for tree, threshold, left, batch_leaves in zip(
            trees, thresholds, left_children, leaves[:, batch]
        ):
            active_rows = np.arange(batch_size)
            node = np.zeros(batch_size, int)
            while len(active_rows):
                for _ in range(_LEVELS_PER_SWEEP):
                    value_indices = offsets.take(
                        tree.feature.take(node, mode="clip"), mode="clip"
                    )
                    value_indices += active_rows
                    goes_right = values.take(
                        value_indices, mode="clip"
                    ) > threshold.take(node, mode="clip")
                    node = left.take(node, mode="clip")
                    node += goes_right
                batch_leaves[active_rows] = node
                still_active = np.flatnonzero(tree.feature.take(node, mode="clip") >= 0)
                active_rows = active_rows.take(still_active)
                node = node.take(still_active)
    return leaves


def _dense_slices(rows: SparseRows, start: int, end: int) -> Iterator[slice]:
    if (
        end - start > 1
        and (end - start) * len(np.unique(rows.indices[start:end])) > _MAX_DENSE_VALUES
    ):
        yield from _dense_slices(rows, start, (start + end) // 2)
        yield from _dense_slices(rows, (start + end) // 2, end)
    else:
        yield slice(start, end)


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative keys. Packing indices into spare bits makes the sort much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & (2**index_bits - 1)


def _sum_weights_by_group(
    group_ids: np.ndarray, class_weights: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, weights, num_groups) for weights in class_weights]
    )


def _find_best_splits(
    columns: _Columns,
    has_zeros: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
    random: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """Return each node's best column, threshold and impurity decrease. ``columns`` must be sorted by node."""
    num_columns = len(columns.size)
    columns_with_zeros = np.flatnonzero(has_zeros)
    column = np.arange(num_columns).repeat(columns.size)
    weights = weights.take(columns.row, 1)
    totals = totals[:, columns.owner]
    # Represent all the implicit zeros of a column with one extra entry.
    weights = np.hstack(
        [
            weights,
            (totals - _sum_weights_by_group(column, weights, num_columns))[
                :, columns_with_zeros
            ],
        ]
    )
    rank = np.append(
        columns.rank, np.full(len(columns_with_zeros), columns.values.searchsorted(0))
    )
    column = np.append(column, columns_with_zeros)
    order = _stable_argsort(column * len(columns.values) + rank)
    rank = rank[order]
    column = column[order]
    weights = weights.take(order, 1)

    candidates = np.flatnonzero((column[:-1] == column[1:]) & (rank[:-1] < rank[1:]))
    cum_weights = np.cumsum(weights, axis=1)
    starts = _start_offsets(columns.size + has_zeros)
    column = column[candidates]
    left_weights = cum_weights.take(candidates, 1) - (
        cum_weights[:, starts] - weights[:, starts]
    ).take(column, 1)
    gain = (
        weighted_gini_impurity(totals.T)[column]
        - weighted_gini_impurity(left_weights.T)
        - weighted_gini_impurity((totals.take(column, 1) - left_weights).T)
    )
    best = _argmax_gain_per_node(gain.round(9), columns.owner[column], random)
    low = columns.values[rank[candidates[best]]]
    high = columns.values[rank[candidates[best] + 1]]
    return (
        column[best],
        np.minimum((low + high) / 2, np.nextafter(high, low)),
        np.maximum(gain[best], 0),
    )


def _argmax_gain_per_node(
    gain: np.ndarray, node_ids: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Return the index of each node's highest gain, breaking ties randomly. Inputs must be sorted by node."""
    starts = np.flatnonzero(np.diff(node_ids, prepend=-1) > 0)
    tied = np.flatnonzero(
        gain
        == np.maximum.reduceat(gain, starts).repeat(np.diff(starts, append=len(gain)))
    )
    ranked = tied[np.lexsort((random.random(len(gain))[tied], node_ids[tied]))]
    return ranked[np.diff(node_ids[ranked], prepend=-1) > 0]


def _sample_features(
    node_ids: np.ndarray, width: int, random: np.random.Generator
) -> np.ndarray:
    """Sample the indices of non-constant columns, at least one per node. ``node_ids`` must be sorted."""
    _, starts, num_splittable = np.unique(
        node_ids, return_index=True, return_counts=True
    )
    num_sampled = np.maximum(
        1,
        random.hypergeometric(num_splittable, width - num_splittable, int(width**0.5)),
    )
    permutation = np.argsort(random.random(len(node_ids)))
    shuffled = permutation[_stable_argsort(node_ids[permutation])]
    return shuffled[
        np.arange(len(node_ids)) < np.repeat(starts + num_sampled, num_splittable)
    ]
