"""Tests for the learners on synthetic visitors with a known signal. Ensembles use few trees only to reduce runtime."""

from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import lit, upper

from staytrail.features.splits import ShuffledClasses
from staytrail.functions.matrices import SparseRows
from staytrail.models import recipes
from staytrail.models.learners import BoostedTrees, Learner
from staytrail.models.publishing import load_model
from staytrail.models.training import MissingClassError, train
from staytrail.models.trees import Tree, grow_tree, weighted_gini_impurity
from tests.builders import from_pandas, make_labelled_visitors
from tests.checks import (
    auc,
    feature_matrix,
    physical_plan,
    collect_sorted_rows,
    to_pandas,
)

SMALL_BOOSTED_CONFIG = replace(
    recipes.BOOSTED_WEIGHTED, learner=BoostedTrees(trees=4, depth=4)
)


class SpyLearner(Learner):
    """Test double that skips fitting and returns the training examples in place of a model."""

    def learn(self, examples, visitors):
        return examples, visitors.withColumn("score", lit(0.5))


@pytest.fixture(scope="module")
def examples(learnable):
    return train(learnable, replace(recipes.LOGISTIC, learner=SpyLearner())).learned


def fit_reference_logistic(pdf, is_train, features, quadratic=False):
    """Fit a logistic regression with Newton's method and return its coefficients and predicted probabilities."""
    encoded = feature_matrix(pdf, pdf[is_train], features)
    if quadratic:
        pairs = combinations_with_replacement(encoded.columns, 2)
        encoded = encoded.join(
            pd.DataFrame(
                {
                    f"{left}*{right}": encoded[left] * encoded[right]
                    for left, right in pairs
                }
            )
        )
    design_matrix = encoded.assign(intercept=1.0).to_numpy()
    labels = pdf.conversion.to_numpy()
    weights = (
        is_train.to_numpy()
        * is_train.sum()
        / (2 * np.bincount(labels[is_train])[labels])
    )
    penalty = np.diag([1.0] * encoded.shape[1] + [0.0])
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefs))
        hessian = (
            design_matrix.T
            * (weights * probabilities * (1 - probabilities))
            @ design_matrix
            + penalty
        )
        coefs -= np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (probabilities - labels)) + penalty @ coefs,
        )
    return dict(zip(encoded.columns, coefs)), probabilities


def holdout_auc(trained):
    holdout = to_pandas(trained.holdout())
    return auc(holdout.conversion, holdout.score)


@pytest.mark.parametrize(
    "recipe",
    [recipes.LOGISTIC_POLYNOMIAL, recipes.NEURAL],
    ids=lambda recipe: recipe.name,
)
def test_learns_feature_interactions(spark, recipe):
    visitors = make_labelled_visitors(2000)
    xor_labels = (visitors.device_category == "desktop") ^ (visitors.country == "Spain")
    df = from_pandas(spark, visitors.assign(conversion=xor_labels.astype("int32")))
    df = df.union(df.withColumn("user_pseudo_id", upper("user_pseudo_id")))
    trained = train(ShuffledClasses.of(df, "conversion"), recipe)
    assert holdout_auc(trained) > 0.99
    assert trained.scores.select(
        upper("user_pseudo_id"), "score"
    ).distinct().count() == len(visitors)


def test_polynomial_model_matches_quadratic_reference_fit(learnable):
    scores = to_pandas(train(learnable, recipes.LOGISTIC_POLYNOMIAL).scores)
    _, probabilities = fit_reference_logistic(
        scores, scores.split == "train", recipes.LOGISTIC.features, quadratic=True
    )
    assert np.abs(scores.score - probabilities).mean() < 1e-3


def test_boosted_trees_min_leaf_size_is_independent_of_row_count(spark):
    small_dataset = ShuffledClasses.of(
        from_pandas(spark, make_labelled_visitors(60)), "conversion"
    )
    assert (
        train(
            small_dataset, replace(SMALL_BOOSTED_CONFIG, learner=BoostedTrees(trees=1))
        ).learned.getMinInstancesPerNode()
        == 20
    )


def test_impure_leaves_contain_only_identical_feature_rows():
    rng = np.random.default_rng(1)
    dense = rng.integers(-1, 3, (3000, 6)) * (rng.random((3000, 6)) < 0.5)
    rows = SparseRows(np.tile(np.arange(6) * 50, (3000, 1)), dense.astype(float))
    weights = np.eye(2)[rng.integers(0, 2, 3000)] * [0.6, 3.1]
    tree = grow_tree(rows, weights, width=400, depth=30, random=rng)
    leaves = tree.leaves_of(rows)
    for leaf in np.unique(leaves):
        leaf_weights = weights[leaves == leaf].sum(axis=0)
        assert tree.share[leaf] == pytest.approx(leaf_weights[1] / leaf_weights.sum())
        assert (
            not leaf_weights.all() or len(np.unique(dense[leaves == leaf], axis=0)) == 1
        )
    assert len(grow_tree(rows, weights, width=400, depth=2, random=rng).feature) == 7


def test_split_threshold_minimises_gini_impurity():
    rng = np.random.default_rng(2)
    values = rng.integers(-9, 9, 200).astype(float)
    weights = np.eye(2)[rng.integers(0, 2, 200)]
    tree = grow_tree(
        SparseRows(np.zeros((200, 1), int), values[:, None]),
        weights,
        width=1,
        depth=1,
        random=rng,
    )
    impurity_by_threshold = {
        threshold: weighted_gini_impurity(weights[values < threshold].sum(axis=0))
        + weighted_gini_impurity(weights[values > threshold].sum(axis=0))
        for threshold in np.arange(-8.5, 8)
    }
    assert tree.threshold[0] == min(
        impurity_by_threshold, key=impurity_by_threshold.get
    )
    assert tree.decrease[0] == pytest.approx(
        weighted_gini_impurity(weights.sum(axis=0))
        - min(impurity_by_threshold.values())
    )


def test_one_hot_rows_reach_correct_leaves_after_attaching_subtree():
    def make_stump(feature, leaf_probabilities):
        return Tree(
            np.array([feature, -1, -1]),
            np.array([0.5, 0, 0]),
            np.array([1, 0, 0]),
            np.array([0, *leaf_probabilities]),
        )

    rows = SparseRows(np.arange(5000)[:, None], np.ones((5000, 1)))
    tree = make_stump(7, [0.1, 0.2]).grafted({1: make_stump(4999, [0.3, 0.4])})
    assert list(tree.share[tree.leaves_of(rows)]) == [
        {7: 0.2, 4999: 0.4}.get(row, 0.3) for row in range(5000)
    ]


def test_boosted_trees_are_independent_of_order_and_partitioning(
    spark, learnable, many_partitions
):
    trained = train(learnable, SMALL_BOOSTED_CONFIG)
    reordered = ShuffledClasses.of(
        from_pandas(spark, make_labelled_visitors(2000)[::-1]).repartition(5),
        "conversion",
    )
    assert holdout_auc(trained) > 0.85
    assert collect_sorted_rows(
        train(reordered, SMALL_BOOSTED_CONFIG).predictions()
    ) == collect_sorted_rows(trained.predictions())


@pytest.mark.parametrize(
    "recipe",
    [recipes.LOGISTIC, recipes.BOOSTED_WEIGHTED, recipes.PRODUCTION],
    ids=lambda recipe: recipe.name,
)
def test_only_train_rows_are_weighted_or_oversampled(learnable, recipe):
    trained = train(learnable, replace(recipe, learner=SpyLearner()))
    num_negatives, num_positives = (
        size - round(size * recipe.test_share) for size in learnable.sizes.values()
    )
    expected = {
        recipes.LOGISTIC: [(num_negatives + num_positives) / 2] * 2,
        recipes.BOOSTED_WEIGHTED: [num_negatives, 20 * num_positives],
        recipes.PRODUCTION: [num_negatives, num_negatives],
    }[recipe]
    examples = trained.learned
    assert [
        weight
        for _, weight in collect_sorted_rows(
            examples.rows.groupBy("label").sum("weight")
        )
    ] == pytest.approx(expected)
    assert (examples.count, examples.total_weight) == pytest.approx(
        (examples.rows.count(), sum(expected))
    )
    assert trained.predictions().filter("conversion_prediction = 0").count() == 2000


def test_training_partition_count_scales_to_twelve_before_partitions_grow(spark):
    large_dataset = ShuffledClasses.of(
        from_pandas(spark, make_labelled_visitors(160_000)), "conversion"
    )
    train_df = train(
        large_dataset, replace(recipes.LOGISTIC, learner=SpyLearner())
    ).learned.rows
    assert (train_df.count(), train_df.rdd.getNumPartitions()) == (128_000, 12)
    assert [
        BoostedTrees().partitions(count) for count in (1, 32_000, 3_200_000, 19_200_000)
    ] == [1, 4, 12, 48]


def test_train_raises_on_missing_class(spark):
    single_class_df = from_pandas(spark, make_labelled_visitors(9).assign(conversion=0))
    with pytest.raises(MissingClassError):
        train(ShuffledClasses.of(single_class_df, "conversion"), SMALL_BOOSTED_CONFIG)


def test_saved_model_reproduces_published_scores_and_reports(model_store, model):
    snapshot = model_store.current()
    scores_df = snapshot.read("scores")
    assert collect_sorted_rows(
        model.score(scores_df.drop("score"))
    ) == collect_sorted_rows(scores_df)
    holdout = to_pandas(scores_df.filter("split = 'test'"))
    metrics = snapshot.read("metrics").first()
    assert (metrics.visitors, metrics.auc) == pytest.approx(
        (600, auc(holdout.conversion, holdout.score))
    )
    assert metrics.brier_score == pytest.approx(
        ((holdout.score - holdout.conversion) ** 2).mean()
    )
    assert metrics.auc > 0.85
    assert (
        snapshot.read("classification_report").count()
        == snapshot.read("confusion_matrix").count()
        == 4
    )


def test_load_model_raises_without_published_model(store):
    with pytest.raises(LookupError):
        load_model(store.current())


def test_saved_model_scores_match_mllib_without_json_serialisation(learnable, model):
    scored_df = model.score(learnable.rows)
    assert "json" not in physical_plan(scored_df).lower()
    mllib_df = model.trees.transform(model.encoding.with_features(scored_df))
    comparison = to_pandas(
        mllib_df.select("score", vector_to_array("probability")[1].alias("expected"))
    )
    np.testing.assert_allclose(comparison.score, comparison.expected, rtol=1e-12)


def test_learners_receive_scoring_input_without_json_serialisation(learnable):
    class PlanSpy(SpyLearner):
        def learn(self, examples, visitors):
            return physical_plan(visitors), super().learn(examples, visitors)[1]

    assert (
        "json"
        not in train(
            learnable, replace(recipes.LOGISTIC, learner=PlanSpy())
        ).learned.lower()
    )
