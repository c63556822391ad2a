"""The base learner interface, and a gradient-boosted trees learner built directly on MLlib."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exp

from staytrail.functions.matrices import SparseRows, feature_parts
from staytrail.models.binning import fit_merged
from staytrail.models.shallow import find_shallow_leaves
from staytrail.models.trees import parse_debug_string
from staytrail.names import SEED
from staytrail.operators.concurrency import adaptive_task_count, task_count
from staytrail.operators.lineage import materialize

# The margin of an MLlib GBT model (the weighted sum of its trees) is half the log-odds.
LOG_ODDS_PER_MARGIN = 2.0

SMALL_TASK_ROWS = 10_000
_LARGE_TASK_ROWS = 500_000

# Boosting this many rows costs about as much as launching a task. Smaller inputs are not worth merging or splitting.
_BOOSTING_TASK_ROWS = 50_000


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows and their precomputed statistics.

    Each row has its features in ``FEATURE_PARTS``, a ``label``, a ``weight`` and a random key, ``lot``. The last
    ``numbers`` features are numeric and present in every row; the others are indicators. The sparse vector
    ``features`` is recomputed on every read unless the learner sets ``stores_vectors``.
    """

    rows: DataFrame
    count: int
    total_weight: float
    width: int
    numbers: int


class Learner(ABC):
    """Base class for algorithms that learn to predict the probability of class 1."""

    # Whether to materialize the feature vectors of the training set up front.
    stores_vectors = True

    @abstractmethod
    def learn(
        self, training_set: TrainingSet, visitors: DataFrame
    ) -> tuple[Any, DataFrame]:
        """Fit on ``training_set``. Return the model, and ``visitors`` with a ``score`` from their ``FEATURE_PARTS``."""

    def partitions(self, rows: int) -> int:
        """Return the number of partitions for a training set with this many rows.

        Training runs hundreds of short passes, and in each one every task is scheduled and reports to the driver. To
        limit that overhead, once there is a full wave of small tasks, task size grows before task count does. The
        result depends only on the row count, because MLlib samples per partition and a model must not depend on the
        cluster size.
        """
        return adaptive_task_count(rows, SMALL_TASK_ROWS, _LARGE_TASK_ROWS)


def boosted_log_odds(model: GBTClassificationModel) -> Column:
    """Compute log-odds from ``FEATURE_PARTS``, avoiding MLlib's sparse vector lookup at every node of every tree."""
    trees = [parsed.tree for parsed in parse_debug_string(model.toDebugString)]
    weights = model.treeWeights

    @arrow_udf("double")
    def margin(indices: pa.Array, values: pa.Array) -> pa.Array:
        leaf_ids = find_shallow_leaves(
            trees, SparseRows.of(pa.table({"indices": indices, "values": values}))
        )
        return pa.array(
            sum(
                weight * tree.share[leaves]
                for tree, weight, leaves in zip(trees, weights, leaf_ids)
            )
        )

    return margin(*feature_parts()) * LOG_ODDS_PER_MARGIN


def boosted_score(model: GBTClassificationModel) -> Column:
    """Return the predicted probability of class 1 as a ``score`` column."""
    return (1 / (1 + exp(-boosted_log_odds(model)))).alias("score")


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees with logistic loss.

    MLlib does not regularize the values of small leaves, so ``min_leaf_rows`` prevents overfitting to single visitors.
    """

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.3
    min_leaf_rows: int = 20

    stores_vectors = False

    def learn(
        self, training_set: TrainingSet, visitors: DataFrame
    ) -> tuple[Any, DataFrame]:
        """Fit an MLlib tree ensemble and return it with the scored ``visitors``."""
        classifier = GBTClassifier(
            weightCol="weight",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=SEED,
        )
        if training_set.count > _BOOSTING_TASK_ROWS:
            model = fit_merged(
                classifier,
                training_set.rows,
                training_set.count,
                training_set.total_weight,
                self._merged_partitions,
            )
        else:
            model = classifier.fit(
                materialize(training_set.rows.select("features", "label", "weight"))
            )
        return model, visitors.select("*", boosted_score(model))

    def _merged_partitions(self, rows: int) -> int:
        return min(self.partitions(rows), task_count(rows, _BOOSTING_TASK_ROWS))
