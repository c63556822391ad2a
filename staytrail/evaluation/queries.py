"""Predefined queries that evaluate the hold-out scores stored in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from staytrail.evaluation import classes, curves
from staytrail.sources.folder import read_holdout_scores


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each model's hold-out visitors by true and predicted class."""
    return classes.confusion_matrix(read_holdout_scores(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, with their averages and the accuracy."""
    return classes.classification_report(read_holdout_scores(spark, folder))


def agreement_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's accuracy, Matthews correlation and Cohen's kappa."""
    return classes.agreement_metrics(read_holdout_scores(spark, folder))


def probability_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's log loss and Brier score."""
    return classes.probability_metrics(read_holdout_scores(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's full ROC curve and exact AUC."""
    return curves.roc_curve(read_holdout_scores(spark, folder))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's full precision-recall curve and average precision."""
    return curves.precision_recall_curve(read_holdout_scores(spark, folder))


def approx_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model's AUC and average precision without computing the full curves."""
    return curves.approximate_ranking_metrics(read_holdout_scores(spark, folder))
