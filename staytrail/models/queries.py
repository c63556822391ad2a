"""Predefined queries that train, evaluate and explain models from a folder of input tables.

Training queries publish to ``target``. Queries that only use a model load it from ``model``, training it first if it
does not exist. Both default to an application-scoped folder keyed by a fingerprint of the current input.
"""

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from staytrail.evaluation.classes import MODEL, report_with_counts
from staytrail.evaluation.curves import threshold_table
from staytrail.features.datasets import CONVERSION, label_users, label_visitors
from staytrail.features.queries import cart_completion_dataset
from staytrail.features.splits import ShuffledClasses
from staytrail.models import recipes, shapley
from staytrail.models.publishing import RECIPE, load_model, train_and_publish
from staytrail.models.recipes import TrainingConfig
from staytrail.models.saved import SavedModel
from staytrail.models.training import holdout_scores, train
from staytrail.names import PURCHASE
from staytrail.operators.concurrency import run_concurrently
from staytrail.operators.lineage import materialize, shared_folder
from staytrail.sources.files import FileSystemClient
from staytrail.sources.folder import read_events, table_path
from staytrail.sources.store import Snapshot, TableStore
from staytrail.tables.users import user_table


def train_conversion_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train, evaluate and save the model that the daily job uses: boosted trees on oversampled visitors."""
    return _train_and_predict(spark, folder, recipes.PRODUCTION, target)


def logistic_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train a class-balanced logistic regression to predict conversion from all visitor features."""
    return _train_and_predict(spark, folder, recipes.LOGISTIC, target)


def logistic_reduced_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train the logistic regression without collinear features, dropping page views and each first category."""
    return _train_and_predict(spark, folder, recipes.LOGISTIC_REDUCED, target)


def logistic_polynomial_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train a logistic regression on all squares and pairwise products of the features to capture interactions."""
    return _train_and_predict(spark, folder, recipes.LOGISTIC_POLYNOMIAL, target)


def neural_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train a small neural network to predict conversion."""
    return _train_and_predict(spark, folder, recipes.NEURAL, target)


def forest_weighted_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train a class-balanced random forest to predict conversion."""
    return _train_and_predict(spark, folder, recipes.FOREST_WEIGHTED, target)


def forest_oversampled_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train a random forest on oversampled visitors to predict conversion."""
    return _train_and_predict(spark, folder, recipes.FOREST_OVERSAMPLED, target)


def boosted_weighted_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train boosted trees with a high class weight on converters."""
    return _train_and_predict(spark, folder, recipes.BOOSTED_WEIGHTED, target)


def cart_completion_model(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Train boosted trees to predict whether a visitor who selected a room completes the purchase."""
    return _train_and_predict(spark, folder, recipes.CART_COMPLETION, target)


def shapley_values(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Decompose each holdout prediction of the saved conversion model into per-feature Shapley values."""
    return _explain_holdout(spark, folder, recipes.PRODUCTION, model)


def cart_shapley_values(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Return the cart model's Shapley values for each holdout visitor, with global feature importance."""
    return shapley.with_mean_abs_contribution(
        _explain_holdout(spark, folder, recipes.CART_COMPLETION, model)
    )


def conversion_model_metrics(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Return the saved conversion model's holdout AUC, average precision, agreement and probability metrics."""
    return _get_model_snapshot(spark, folder, recipes.PRODUCTION, model).read("metrics")


def conversion_model_curves(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Return the saved conversion model's holdout ROC and precision-recall curves, for choosing whom to target."""
    scores = _get_model_snapshot(spark, folder, recipes.PRODUCTION, model).read(
        "scores"
    )
    return threshold_table(holdout_scores(scores, recipes.PRODUCTION.name, CONVERSION))


def cart_model_metrics(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Return the cart completion model's holdout AUC, average precision, agreement and probability metrics."""
    return _get_model_snapshot(spark, folder, recipes.CART_COMPLETION, model).read(
        "metrics"
    )


def trained_model_reports(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Return the holdout per-class report and confusion matrix for all eight conversion models and the cart model."""
    scores = _load_model_scores(
        spark, folder, [*recipes.CONVERSION_MODELS, recipes.CART_COMPLETION], models
    )
    visitor_counts = scores.groupBy(MODEL).agg(count("*").alias("visitors"))
    report = report_with_counts(scores.filter(col("split") == "test"))
    return report.join(visitor_counts, MODEL).select(
        MODEL, "line", "visitors", *report.drop(MODEL, "line").columns
    )


def trained_model_curves(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Return holdout ROC and precision-recall curves for the cart, weighted boosted tree and neural network models."""
    scores = _load_model_scores(
        spark,
        folder,
        [recipes.CART_COMPLETION, recipes.BOOSTED_WEIGHTED, recipes.NEURAL],
        models,
    )
    points = threshold_table(scores.filter(col("split") == "test")).withColumnRenamed(
        "recall", "tpr"
    )
    count_cols = "true_positives", "false_positives"
    return points.select(
        MODEL,
        "threshold",
        *count_cols,
        "tpr",
        "fpr",
        "precision",
        "auc",
        "average_precision",
    )


def conversion_model(
    spark: SparkSession, folder: str, model: str | None = None
) -> SavedModel:
    """Load the model that ``train_conversion_model`` saves for this input."""
    return load_model(_get_model_snapshot(spark, folder, recipes.PRODUCTION, model))


def conversion_model_and_users(
    spark: SparkSession, folder: str, model: str | None = None
) -> tuple[SavedModel, DataFrame]:
    """Return the ``conversion_model`` and the user table, which training reuses to avoid aggregating events twice."""
    users = user_table(read_events(spark, folder))
    dataset = None
    if (
        RECIPE
        not in _get_model_store(spark, folder, recipes.PRODUCTION, model)
        .current()
        .labels
    ):
        users = materialize(users)
        dataset = ShuffledClasses.of(label_users(users), CONVERSION)
    return (
        load_model(
            _get_model_snapshot(spark, folder, recipes.PRODUCTION, model, dataset)
        ),
        users,
    )


def _load_labeled_visitors(spark: SparkSession, folder: str) -> ShuffledClasses:
    return ShuffledClasses.of(label_visitors(read_events(spark, folder)), CONVERSION)


def _get_model_store(
    spark: SparkSession, folder: str, recipe: TrainingConfig, path: str | None = None
) -> TableStore:
    if path:
        return TableStore(spark, path)
    tables = (
        ["web_events", "hotel_hosts", "hotel_aliases"]
        if recipe is recipes.CART_COMPLETION
        else ["web_events"]
    )
    inputs = [
        repr(recipe),
        *[FileSystemClient(spark).stamp(table_path(folder, name)) for name in tables],
    ]
    fingerprint = hashlib.sha256(" ".join(inputs).encode()).hexdigest()[:16]
    return TableStore(spark, f"{shared_folder(spark)}/{recipe.name}-{fingerprint}")


def _build_dataset(
    spark: SparkSession, folder: str, recipe: TrainingConfig
) -> ShuffledClasses:
    if recipe is recipes.CART_COMPLETION:
        return ShuffledClasses.of(cart_completion_dataset(spark, folder), PURCHASE)
    return _load_labeled_visitors(spark, folder)


def _train_and_predict(
    spark: SparkSession, folder: str, recipe: TrainingConfig, target: str | None
) -> DataFrame:
    store = _get_model_store(spark, folder, recipe, target)
    return train_and_publish(
        store, _build_dataset(spark, folder, recipe), recipe
    ).predictions()


def _get_model_snapshot(
    spark: SparkSession,
    folder: str,
    recipe: TrainingConfig,
    path: str | None = None,
    dataset: ShuffledClasses | None = None,
) -> Snapshot:
    store = _get_model_store(spark, folder, recipe, path)
    published_name = store.current().labels.get(RECIPE)
    if published_name is None:
        train_and_publish(
            store, dataset or _build_dataset(spark, folder, recipe), recipe
        )
    elif published_name != recipe.name:
        raise ValueError(f"{store.root} holds {published_name}, not {recipe.name}.")
    return store.current()


def _load_model_scores(
    spark: SparkSession,
    folder: str,
    wanted: Sequence[TrainingConfig],
    models: str | None,
) -> DataFrame:
    """Union the scores of several models, each stored in a subfolder of ``models`` named after the model."""

    def model_path(recipe: TrainingConfig) -> str | None:
        return models and f"{models}/{recipe.name}"

    # Conversion models that still need training share a single scan of the event log.
    untrained = [
        config
        for config in wanted
        if RECIPE
        not in _get_model_store(spark, folder, config, model_path(config))
        .current()
        .labels
    ]
    untrained_conversion = [
        config for config in untrained if config is not recipes.CART_COMPLETION
    ]
    visitors = _load_labeled_visitors(spark, folder) if untrained_conversion else None

    def load_scores(recipe: TrainingConfig) -> DataFrame:
        scores = _get_model_snapshot(
            spark,
            folder,
            recipe,
            model_path(recipe),
            visitors if recipe in untrained_conversion else None,
        ).read("scores")
        label = col(PURCHASE if recipe is recipes.CART_COMPLETION else CONVERSION)
        return scores.select(
            lit(recipe.name).alias(MODEL), label.alias(CONVERSION), "split", "score"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, load_scores, wanted, at_once=len(wanted)),
    )


def _explain_holdout(
    spark: SparkSession, folder: str, recipe: TrainingConfig, path: str | None = None
) -> DataFrame:
    snapshot = _get_model_snapshot(spark, folder, recipe, path)
    return shapley.explain(
        load_model(snapshot), snapshot.read("scores").filter(col("split") == "test")
    )
