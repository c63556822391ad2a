"""The training pipeline shared by all models: split, fit the encoding, rebalance, fit the model, score."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from staytrail.evaluation.classes import MODEL, predicted_class
from staytrail.features.datasets import balancing_weights, value_by_class, class_sizes
from staytrail.features.encoding import Encoding, to_sparse_parts, sparse_vector
from staytrail.features.oversampling import synthetic_samples
from staytrail.features.splits import (
    ShuffledClasses,
    repartition_deterministically,
    lot,
)
from staytrail.functions.matrices import FEATURE_PARTS, feature_parts
from staytrail.models.learners import TrainingSet
from staytrail.models.recipes import TrainingConfig
from staytrail.names import USER
from staytrail.operators.lineage import materialize

# Declares the label as binary so that MLlib does not run a job to count the classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class MissingClassError(ValueError):
    """Raised when the training split does not contain both classes."""


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model. ``scores`` holds every row of its dataset, with its ``split`` and ``score``."""

    name: str
    label: str
    encoding: Encoding
    learned: Any
    scores: DataFrame

    def holdout(self) -> DataFrame:
        return holdout_scores(self.scores, self.name, self.label)

    def predictions(self) -> DataFrame:
        """Return each visitor's label, split, predicted class and probability."""
        return self.scores.select(
            USER, self.label, "split", *prediction_columns(self.label)
        )


def holdout_scores(scores: DataFrame, model_name: str, label_col: str) -> DataFrame:
    """Return a model's test split scores in the schema that the evaluation functions expect."""
    test_df = scores.filter(col("split") == "test")
    return test_df.select(
        lit(model_name).alias(MODEL), col(label_col).alias("conversion"), "score"
    )


def prediction_columns(label_col: str) -> list[Column]:
    """Derive the ``<label_col>_prediction`` and ``<label_col>_probability`` columns from ``score``."""
    score = col("score")
    return [
        predicted_class(score).alias(f"{label_col}_prediction"),
        score.alias(f"{label_col}_probability"),
    ]


def train(
    dataset: ShuffledClasses, config: TrainingConfig, split: Column | None = None
) -> TrainedModel:
    """Fit a model on the training split only and score all rows. ``split`` overrides the configured holdout."""
    if split is None:
        split = dataset.split(config.test_share)
        class_counts = {
            label: dataset.sizes[label] - test_count
            for label, test_count in dataset.test_sizes(config.test_share).items()
        }
    else:
        class_counts = class_sizes(dataset.rows.filter(split == "train"), dataset.label)
    df = dataset.rows.withColumn("split", split).drop("position")
    train_df = df.filter(col("split") == "train")
    if not all(class_counts.values()):
        raise MissingClassError(
            f"{config.name} needs both classes, but its training rows per class are {class_counts}."
        )
    encoding = Encoding.fit(train_df, config.features)
    training_set = _build_training_set(
        train_df, dataset.label, class_counts, encoding, config
    )
    model, scored_df = config.learner.learn(training_set, encoding.with_parts(df))
    return TrainedModel(
        config.name,
        dataset.label,
        encoding,
        model,
        materialize(scored_df.drop(FEATURE_PARTS)),
    )


def _build_training_set(
    df: DataFrame,
    label_col: str,
    class_counts: dict[int, int],
    encoding: Encoding,
    config: TrainingConfig,
) -> TrainingSet:
    encoded_df = encoding.encode(df).select(
        label_col, "entries", lot(USER, "layout").alias("lot")
    )
    if config.oversample and min(class_counts.values()) > 1:
        synthetic_df = synthetic_samples(df, encoding, label_col)
        encoded_df = encoded_df.unionByName(
            synthetic_df.select(
                label_col, "entries", lot("sample_no", "layout").alias("lot")
            )
        )
        class_counts = dict.fromkeys(class_counts, max(class_counts.values()))
    class_weights = (
        balancing_weights(class_counts)
        if config.balance
        else {0: 1.0, 1: config.positive_weight}
    )
    num_rows = sum(class_counts.values())
    repartitioned_df = repartition_deterministically(
        encoded_df, "lot", config.learner.partitions(num_rows)
    ).select(
        to_sparse_parts(col("entries")),
        col(label_col).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        value_by_class(label_col, class_weights).alias("weight"),
        "lot",
    )
    total_weight = sum(
        class_weights[label] * class_counts[label] for label in class_counts
    )
    vector = sparse_vector(*feature_parts(), encoding.width)
    if config.learner.stores_vectors:
        train_df = materialize(repartitioned_df.select("*", vector))
    else:
        train_df = materialize(repartitioned_df).select("*", vector)
    return TrainingSet(
        train_df, num_rows, total_weight, encoding.width, len(encoding.numbers)
    )
