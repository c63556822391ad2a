"""The training job, which publishes a model, its scores and its holdout reports atomically."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from staytrail.evaluation.classes import (
    MODEL,
    agreement_metrics,
    classification_report,
    confusion_matrix,
    probability_metrics,
)
from staytrail.evaluation.curves import ranking_metrics
from staytrail.features.splits import ShuffledClasses
from staytrail.models.learners import BoostedTrees
from staytrail.models.recipes import TrainingConfig
from staytrail.models.saved import SavedModel
from staytrail.models.training import TrainedModel, train
from staytrail.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

# Keys of the metadata labels that a training run writes to its store.
RECIPE = "recipe"
TRAINED_AS_OF = "trained_as_of"
_MODEL_FOLDER = "model_folder"


def train_and_publish(
    store: TableStore,
    dataset: ShuffledClasses,
    config: TrainingConfig,
    as_of: date | None = None,
) -> TrainedModel:
    """Train a model and publish its ``scores``, its holdout reports and the cutoff date of its data.

    A boosted tree model is saved alongside them, and its published scores come from the reloaded model.
    """
    trained = train(dataset, config)
    with store.publication() as draft:
        scores = trained.scores
        draft.labels.pop(_MODEL_FOLDER, None)
        draft.labels.update(
            {RECIPE: config.name, TRAINED_AS_OF: as_of and as_of.isoformat()}
        )
        if isinstance(config.learner, BoostedTrees):
            folder = draft.labels[_MODEL_FOLDER] = f"model/{draft.new_run()}"
            saved_model = SavedModel.save(
                store.spark, f"{store.root}/{folder}", trained.encoding, trained.learned
            )
            scores = saved_model.score(scores.drop("score"))
        draft.replace_all(
            {"scores": scores, **build_holdout_reports(trained.holdout())}
        )
    if log.isEnabledFor(logging.INFO):
        for row in [
            *draft.read("classification_report").collect(),
            *draft.read("metrics").collect(),
        ]:
            log.info("%s", row.asDict())
    return replace(trained, scores=draft.read("scores"))


def build_holdout_reports(holdout_df: DataFrame) -> dict[str, DataFrame]:
    """Build the per-class report, confusion matrix, and one row of ranking, agreement and probability ``metrics``."""
    metrics = ranking_metrics(holdout_df)
    for extra_metrics in (
        agreement_metrics(holdout_df),
        probability_metrics(holdout_df),
    ):
        metrics = metrics.join(extra_metrics.drop("visitors"), MODEL)
    return {
        "classification_report": classification_report(holdout_df),
        "confusion_matrix": confusion_matrix(holdout_df),
        "metrics": metrics,
    }


def has_model(snapshot: Snapshot) -> bool:
    return _MODEL_FOLDER in snapshot.labels


def load_model(snapshot: Snapshot) -> SavedModel:
    """Load the boosted tree model published by a training job."""
    if not has_model(snapshot):
        raise LookupError(f"No model is published in {snapshot.store.root}.")
    return SavedModel.load(
        snapshot.store.spark, f"{snapshot.store.root}/{snapshot.labels[_MODEL_FOLDER]}"
    )
