"""Tests that compare boosting on examples aggregated by bin with MLlib on the full training set."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from staytrail.features.encoding import FeatureSet
from staytrail.features.splits import ShuffledClasses
from staytrail.models import learners, recipes
from staytrail.models.learners import BoostedTrees
from staytrail.models.training import train
from tests.builders import from_pandas, make_labelled_visitors
from tests.checks import to_pandas

FEATURES = FeatureSet(
    ("device_category",),
    ("refund", "num_events", "seconds_since_first_touch"),
    True,
    False,
)
TRAINING_CONFIG = replace(
    recipes.BOOSTED_WEIGHTED, features=FEATURES, learner=BoostedTrees(trees=3, depth=3)
)


@pytest.fixture(scope="module")
def crowd(spark):
    visitors_df = from_pandas(spark, make_labelled_visitors(80_000))
    centered_seconds = col("seconds_since_first_touch") - 300
    return ShuffledClasses.of(
        visitors_df.withColumn("seconds_since_first_touch", centered_seconds),
        "conversion",
    )


@pytest.fixture
def boosted_on(monkeypatch):
    """Record the row count, total weight and partition count of each GBTClassifier.fit input."""
    fit_stats, original_fit = [], GBTClassifier.fit

    def fit_spy(estimator, df):
        fit_stats.append(
            (*df.agg(count("*"), F.sum("weight")).first(), df.rdd.getNumPartitions())
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    return fit_stats


def test_boosting_trains_on_distinct_bins_and_preserves_total_weight(crowd, boosted_on):
    train(crowd, replace(TRAINING_CONFIG, positive_weight=1.0))
    [(row_count, total_weight, num_partitions)] = boosted_on
    assert row_count <= 2 * 3 * 32 * 32
    assert (total_weight, num_partitions) == (56_000, 1)


@pytest.mark.parametrize(
    ("positive_weight", "min_leaf_rows"), [(1.0, 4_000), (20.0, 20)]
)
def test_aggregating_by_bin_preserves_scores(
    crowd, monkeypatch, positive_weight, min_leaf_rows
):
    learner = replace(TRAINING_CONFIG.learner, min_leaf_rows=min_leaf_rows)

    def train_and_score():
        trained = train(
            crowd,
            replace(TRAINING_CONFIG, learner=learner, positive_weight=positive_weight),
        )
        return to_pandas(trained.scores).sort_values("user_pseudo_id").score

    scores_with_aggregation = train_and_score()
    monkeypatch.setattr(learners, "_BOOSTING_TASK_ROWS", 80_000)
    np.testing.assert_allclose(scores_with_aggregation, train_and_score(), atol=1e-9)
