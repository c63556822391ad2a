"""Exact Shapley values of boosted trees, in log-odds (Lundberg et al., Nature Machine Intelligence 2020).

The value of a feature subset is the model's expected output when, at splits on any other feature, both branches are
averaged by their fractions of the training weight. That value is a sum over leaves, and each leaf's term is a product
with one factor per feature on its path. The Shapley values of a product are integrals of a low-degree polynomial (Owen,
Management Science 1972), which Gauss-Legendre quadrature evaluates exactly.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    concat,
    desc,
    lit,
    posexplode,
    row_number,
)

from staytrail.evaluation.classes import MODEL
from staytrail.functions.matrices import to_lists, to_matrix
from staytrail.models.learners import LOG_ODDS_PER_MARGIN
from staytrail.models.saved import SavedModel
from staytrail.names import USER
from staytrail.operators.concurrency import adaptive_task_count
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize


@dataclass(frozen=True)
class Leaf:
    """A leaf's output and, per path feature, the range ``(low, high]`` and the weight fraction following the path."""

    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    @cached_property
    def by_case(self) -> np.ndarray:
        """Contribution lookup table, indexed by feature and by a bitmask of the ranges that a row falls in."""
        nodes, node_weights = _gauss_legendre_quadrature(len(self.features) // 2 + 1)
        bits = np.arange(len(self.features))[:, None]
        delta = (np.arange(2 ** len(bits)) >> bits & 1) - self.share[:, None]
        factors = self.share[:, None] + (nodes[:, None, None] + 1) / 2 * delta
        product_of_others = factors.prod(axis=1, keepdims=True) / factors
        return (
            self.value
            * delta
            * np.einsum("n,nfc->fc", node_weights / 2, product_of_others)
        )


def explain(model: SavedModel, df: DataFrame) -> DataFrame:
    """Return one row per visitor and feature. A visitor's contributions plus ``base_value`` sum to ``log_odds``."""
    leaves = _extract_leaves(df.sparkSession, model)
    base_value = float(sum(leaf.value * leaf.share.prod() for leaf in leaves))

    @arrow_udf("array<double>")
    def contributions(inputs: pa.Array) -> pa.Array:
        return to_lists(_compute_contributions(leaves, to_matrix(inputs)))

    encoding = model.encoding
    inputs = vector_to_array("features")
    indicators = F.slice(inputs, 1, encoding.indicator_count)
    # Repartition first: rows are small but expensive to process, and holdout rows tend to be skewed across partitions.
    # Every task receives all leaves and rebuilds their lookup tables, so large inputs use larger tasks.
    repartitioned_df = df.repartition(
        adaptive_task_count(df.count(), least_rows=1_000, most_rows=30_000), USER
    )
    explained_df = model.trees.transform(
        encoding.with_features(repartitioned_df)
    ).select(
        USER,
        concat(
            indicators, array(*[col(name).cast("double") for name in encoding.numbers])
        ).alias("shown"),
        contributions(inputs).alias("contributions"),
        (vector_to_array("rawPrediction")[1] * LOG_ODDS_PER_MARGIN).alias("log_odds"),
    )
    exploded_df = materialize(explained_df).select(
        "*", posexplode("contributions").alias("at", "contribution")
    )
    shapley_df = exploded_df.withColumn("feature_value", col("shown")[col("at")]).drop(
        "shown", "contributions"
    )
    return encoding.with_name(shapley_df, "at").select(
        USER,
        "feature",
        "feature_value",
        "contribution",
        lit(base_value).alias("base_value"),
        "log_odds",
    )


def with_mean_abs_contribution(shapley_df: DataFrame) -> DataFrame:
    """Add each feature's ``mean_abs_contribution`` across all visitors in the input."""
    importance_df = shapley_df.groupBy("feature").agg(
        avg(F.abs("contribution")).alias("mean_abs_contribution")
    )
    return KeyedTable(materialize(importance_df), ["feature"]).attach(shapley_df)


def summarize_feature_importance(shapley_df: DataFrame) -> DataFrame:
    """Rank features by mean absolute contribution within each ``model_name``."""
    rank_window = Window.partitionBy(MODEL).orderBy(
        desc("mean_abs_contribution"), "feature"
    )
    return (
        shapley_df.groupBy(MODEL, "feature")
        .agg(
            avg(F.abs("contribution")).alias("mean_abs_contribution"),
            avg("contribution").alias("mean_contribution"),
            F.max("base_value").alias("base_value"),
        )
        .withColumn("feature_rank", row_number().over(rank_window))
    )


def _extract_leaves(spark: SparkSession, model: SavedModel) -> list[Leaf]:
    trees: dict[int, dict[int, Row]] = {}
    # The collect is bounded by tree count and depth: 100 trees of depth 6 have at most 12,700 nodes.
    for node in model.nodes(spark).collect():
        trees.setdefault(node.treeID, {})[node.id] = node
    return [
        leaf
        for tree_id, weight in enumerate(model.trees.treeWeights)
        for leaf in _iter_subtree_leaves(
            trees[tree_id], trees[tree_id][0], {}, weight * LOG_ODDS_PER_MARGIN
        )
    ]


def _iter_subtree_leaves(
    tree: Mapping[int, Row], node: Row, path: Mapping[int, tuple], scale: float
) -> Iterator[Leaf]:
    if node.leftChild < 0:
        yield Leaf(
            node.prediction * scale,
            np.array(list(path), int),
            *np.reshape(list(path.values()), (-1, 3)).T,
        )
        return
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    low, high, fraction = path.get(feature, (-np.inf, np.inf, 1.0))
    left = tree[node.leftChild]
    right = tree[node.rightChild]
    weight = left.impurityStats[0] + right.impurityStats[0]
    for child, bounds in (
        (left, (low, min(high, threshold))),
        (right, (max(low, threshold), high)),
    ):
        yield from _iter_subtree_leaves(
            tree,
            child,
            {**path, feature: (*bounds, fraction * child.impurityStats[0] / weight)},
            scale,
        )


@cache
def _gauss_legendre_quadrature(points: int) -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(points)


def _compute_contributions(leaves: Sequence[Leaf], inputs: np.ndarray) -> np.ndarray:
    values_by_feature = np.ascontiguousarray(inputs.T)
    totals = np.zeros_like(values_by_feature)

    # Cache the comparisons, since thousands of leaves share a few hundred thresholds.
    @cache
    def is_above(feature: int, threshold: float) -> np.ndarray:
        return values_by_feature[feature] > threshold

    for leaf in leaves:
        features = leaf.features.tolist()
        bitmask = np.zeros(len(inputs), np.min_scalar_type(2 ** len(leaf.features)))
        for feature, low, high in reversed(
            list(zip(features, leaf.low.tolist(), leaf.high.tolist()))
        ):
            bitmask += bitmask
            bitmask += (is_above(feature, low) > is_above(feature, high)).view(np.uint8)
        bitmask = bitmask.astype(int)
        for feature, contribution in zip(features, leaf.by_case, strict=True):
            totals[feature] += contribution.take(bitmask, mode="clip")
    return totals.T
