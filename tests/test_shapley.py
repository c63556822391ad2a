import math
from dataclasses import replace
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, lit, nullif

from staytrail.features.encoding import FeatureSet
from staytrail.features.splits import ShuffledClasses
from staytrail.models import recipes, shapley
from staytrail.models.learners import BoostedTrees
from staytrail.models.saved import SavedModel
from staytrail.models.training import train
from tests.builders import from_pandas, make_labelled_visitors
from tests.checks import to_pandas

FEATURES = FeatureSet(
    ("device_category",),
    ("refund", "num_views", "num_events", "num_scrolls"),
    True,
    False,
)
TRAINING_CONFIG = replace(
    recipes.BOOSTED_WEIGHTED,
    features=FEATURES,
    learner=BoostedTrees(trees=3, depth=6, min_leaf_rows=1),
)


def fit(spark, visitors_df, model_dir):
    trained = train(ShuffledClasses.of(visitors_df, "conversion"), TRAINING_CONFIG)
    return (
        SavedModel.save(spark, str(model_dir), trained.encoding, trained.learned),
        trained.scores,
    )


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    visitors_df = from_pandas(spark, make_labelled_visitors(600)).withColumn(
        "num_scrolls", nullif("num_scrolls", lit(2))
    )
    return fit(spark, visitors_df, tmp_path_factory.mktemp("explained"))


def brute_force_shapley(spark, model, scores_df):
    """Return a function that computes Shapley values by definition, with branch weights recomputed from the training rows."""
    nodes = {(node.treeID, node.id): node for node in model.nodes(spark).collect()}
    train_rows = model.encoding.with_features(
        scores_df.filter("split = 'train'")
    ).collect()
    matrix = np.array([row.features.toArray() for row in train_rows])
    sample_weights = np.array(
        [
            TRAINING_CONFIG.positive_weight if row.conversion else 1.0
            for row in train_rows
        ]
    )
    tree_weights = model.trees.treeWeights
    num_features = matrix.shape[1]

    def expected_output(tree_id, node, node_weights, inputs, coalition):
        if node.leftChild < 0:
            return node.prediction
        feature = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        total = 0.0
        for child_id, is_left in ((node.leftChild, True), (node.rightChild, False)):
            child_weights = node_weights * (
                (matrix[:, feature] <= threshold) == is_left
            )
            branch_prob = (
                (inputs[feature] <= threshold) == is_left
                if feature in coalition
                else child_weights.sum() / node_weights.sum()
            )
            total += branch_prob and branch_prob * expected_output(
                tree_id, nodes[tree_id, child_id], child_weights, inputs, coalition
            )
        return total

    def compute_shapley_values(inputs):
        @cache
        def payoff(coalition):
            outputs = [
                expected_output(
                    tree_id, nodes[tree_id, 0], sample_weights, inputs, coalition
                )
                for tree_id in range(len(tree_weights))
            ]
            return 2 * np.dot(tree_weights, outputs)

        return [
            sum(
                (payoff(frozenset({*subset, feature})) - payoff(frozenset(subset)))
                / (num_features * math.comb(num_features - 1, size))
                for size in range(num_features)
                for subset in combinations(set(range(num_features)) - {feature}, size)
            )
            for feature in range(num_features)
        ]

    return compute_shapley_values


def test_contributions_match_brute_force_shapley(spark, fitted):
    model, scores_df = fitted
    explanations_pdf = to_pandas(shapley.explain(model, scores_df))
    contributions_pdf = explanations_pdf.pivot(
        index="user_pseudo_id", columns="feature", values="contribution"
    )[model.encoding.names]
    compute_expected = brute_force_shapley(spark, model, scores_df)
    for row in (
        model.encoding.with_features(scores_df).orderBy("user_pseudo_id").take(8)
    ):
        assert list(contributions_pdf.loc[row.user_pseudo_id]) == pytest.approx(
            compute_expected(row.features), abs=1e-9
        )
    assert (contributions_pdf.refund == 0).all()


def test_explanations_sum_to_log_odds_and_preserve_missing_values(fitted):
    model, scores_df = fitted
    explanations_pdf = to_pandas(
        shapley.with_mean_abs_contribution(shapley.explain(model, scores_df))
    )
    visitors_pdf = to_pandas(scores_df).set_index("user_pseudo_id").sort_index()
    per_visitor = explanations_pdf.groupby("user_pseudo_id")
    np.testing.assert_allclose(
        per_visitor.contribution.sum() + explanations_pdf.base_value[0],
        per_visitor.log_odds.first(),
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-per_visitor.log_odds.first())), visitors_pdf.score
    )
    feature_values_pdf = explanations_pdf.pivot(
        index="user_pseudo_id", columns="feature", values="feature_value"
    )
    np.testing.assert_array_equal(
        feature_values_pdf.num_scrolls, visitors_pdf.num_scrolls
    )
    expected_mean_abs = (
        explanations_pdf.contribution.abs()
        .groupby(explanations_pdf.feature)
        .transform("mean")
    )
    np.testing.assert_allclose(
        explanations_pdf.mean_abs_contribution, expected_mean_abs
    )


def test_feature_importance_ranks_predictive_feature_first(fitted):
    summary_df = shapley.summarize_feature_importance(
        shapley.explain(*fitted).withColumn("model_name", lit("m"))
    ).orderBy("feature_rank")
    features = [row.feature for row in summary_df.collect()]
    assert (features[0], features[-1]) == ("num_events", "refund")


def test_model_without_splits_has_zero_contributions(spark, tmp_path):
    constant_features_pdf = (
        make_labelled_visitors(1)
        .iloc[[0] * 10]
        .assign(user_pseudo_id=list("abcdefghij"), conversion=[0, 1] * 5)
    )
    explanations_pdf = to_pandas(
        shapley.explain(
            *fit(spark, from_pandas(spark, constant_features_pdf), tmp_path)
        )
    )
    assert (explanations_pdf.contribution == 0).all()
    np.testing.assert_allclose(explanations_pdf.base_value, explanations_pdf.log_odds)


def test_explain_uses_larger_partitions_for_large_inputs(spark, fitted):
    model, scores_df = fitted
    large_df = scores_df.crossJoin(spark.range(30)).withColumn(
        "user_pseudo_id", concat_ws("/", "user_pseudo_id", "id")
    )
    explanations_df = shapley.explain(model, large_df)
    assert (explanations_df.count(), explanations_df.rdd.getNumPartitions()) == (
        18_000 * model.encoding.width,
        12,
    )


def test_leaf_contributions_are_cached_across_batches(spark, fitted, monkeypatch):
    leaves = shapley._extract_leaves(spark, fitted[0])
    einsum_calls = []
    original_einsum = np.einsum
    inputs = (
        np.random.default_rng(3)
        .integers(0, 12, (50, fitted[0].encoding.width))
        .astype(float)
    )
    monkeypatch.setattr(
        np, "einsum", lambda *args: einsum_calls.append(args) or original_einsum(*args)
    )
    batched_contributions = np.vstack(
        [shapley._compute_contributions(leaves, batch) for batch in np.split(inputs, 5)]
    )
    np.testing.assert_array_equal(
        batched_contributions, shapley._compute_contributions(leaves, inputs)
    )
    assert len(einsum_calls) == len(leaves)
