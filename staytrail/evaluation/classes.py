"""Metrics for predicted classes and probabilities. Each is computed in a single aggregation."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from staytrail.functions.reuse import built_once

MODEL = "model_name"

# A probability above this predicts class 1.
DECISION_THRESHOLD = 0.5

# Probabilities are clipped to this minimum so that log loss stays finite for a fully confident wrong prediction.
_MIN_PROBABILITY = 1e-15

_CLASSES = (0, 1)


def predicted_class(probability: Column) -> Column:
    return (probability > DECISION_THRESHOLD).cast("int")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows with a label of 0 or 1 and a score in [0, 1]."""
    return scores.filter(col("conversion").isin(*_CLASSES) & col("score").between(0, 1))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count each model's visitors by true and predicted class, including cells with a count of zero."""
    cells = [
        struct(
            lit(actual).alias("conversion"),
            lit(pred).alias("prediction"),
            _cell(actual, pred).alias("visitors"),
        )
        for actual, pred in product(_CLASSES, _CLASSES)
    ]
    return _cell_counts(scores).select(MODEL, inline(array(*cells)))


def classification_report(scores: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and support-weighted averages and accuracy."""
    return report_with_counts(scores).select(
        MODEL, "line", "precision", "recall", "f1", "support", "accuracy"
    )


def report_with_counts(scores: DataFrame) -> DataFrame:
    """Return ``classification_report`` plus counts by predicted class. The class lines form the confusion matrix."""

    def build_line(name: str, metrics: dict[str, Column], *classes: int) -> Column:
        predicted = [
            sum(_cell(actual, pred) for actual in classes) for pred in _CLASSES
        ]
        counts = {
            "support": predicted[0] + predicted[1],
            "predicted_0": predicted[0],
            "predicted_1": predicted[1],
        }
        return struct(
            lit(name).alias("line"),
            *[value.alias(key) for key, value in (counts | metrics).items()],
        )

    metrics_0 = _class_metrics(0)
    metrics_1 = _class_metrics(1)
    lines = array(
        build_line("0", metrics_0, 0),
        build_line("1", metrics_1, 1),
        build_line(
            "macro",
            {name: (metrics_0[name] + metrics_1[name]) / 2 for name in metrics_0},
            *_CLASSES,
        ),
        build_line(
            "weighted",
            {
                name: (
                    metrics_0[name] * _actual_count(0)
                    + metrics_1[name] * _actual_count(1)
                )
                / _rows()
                for name in metrics_0
            },
            *_CLASSES,
        ),
    )
    return _cell_counts(scores).select(
        MODEL, inline(lines), _accuracy().alias("accuracy")
    )


def positive_class_metrics(scores: DataFrame) -> DataFrame:
    """Return one row per model with confusion matrix counts, accuracy, and precision, recall and F1 for class 1."""
    return _cell_counts(scores).select(
        MODEL,
        _cell(1, 1).alias("true_positives"),
        _cell(0, 1).alias("false_positives"),
        _cell(1, 0).alias("false_negatives"),
        _cell(0, 0).alias("true_negatives"),
        _accuracy().alias("accuracy"),
        *[value.alias(name) for name, value in _class_metrics(1).items()],
    )


def agreement_metrics(scores: DataFrame) -> DataFrame:
    """Compute accuracy, Matthews correlation and Cohen's kappa per model.

    The correlation is 0 if labels or predictions are constant. Kappa is null if the expected chance agreement is 1.
    """

    def multiply(left: Column, right: Column) -> Column:
        # Cast to double because products of counts in the billions overflow bigint.
        return left.cast("double") * right

    determinant = multiply(_cell(1, 1), _cell(0, 0)) - multiply(
        _cell(1, 0), _cell(0, 1)
    )
    mcc_denominator = sqrt(
        multiply(_actual_count(0), _actual_count(1))
        * multiply(_predicted_count(0), _predicted_count(1))
    )
    kappa_denominator = multiply(_actual_count(0), _predicted_count(1)) + multiply(
        _actual_count(1), _predicted_count(0)
    )
    return _cell_counts(scores).select(
        MODEL,
        _rows().alias("visitors"),
        _accuracy().alias("accuracy"),
        _divide_or_zero(determinant, mcc_denominator).alias("matthews"),
        try_divide(2 * determinant, kappa_denominator).alias("kappa"),
    )


def probability_metrics(scores: DataFrame) -> DataFrame:
    """Compute log loss and Brier score per model."""
    score, label = col("score"), col("conversion")
    true_class_probability = when(label == 1, score).otherwise(1 - score)
    return (
        filter_valid_scores(scores)
        .groupBy(MODEL)
        .agg(
            count("*").alias("visitors"),
            avg(-log(greatest(true_class_probability, lit(_MIN_PROBABILITY)))).alias(
                "log_loss"
            ),
            avg((score - label) ** 2).alias("brier_score"),
        )
    )


def _cell_counts(scores: DataFrame) -> DataFrame:
    label = col("conversion")
    prediction = predicted_class(col("score"))
    counts = [
        count_if((label == actual) & (prediction == pred)).alias(
            f"true_{actual}_said_{pred}"
        )
        for actual, pred in product(_CLASSES, _CLASSES)
    ]
    return filter_valid_scores(scores).groupBy(MODEL).agg(*counts)


@built_once
def _cell(true: int, said: int) -> Column:
    return col(f"true_{true}_said_{said}")


def _actual_count(label: int) -> Column:
    return _cell(label, 0) + _cell(label, 1)


def _predicted_count(label: int) -> Column:
    return _cell(0, label) + _cell(1, label)


@built_once
def _rows() -> Column:
    return _actual_count(0) + _actual_count(1)


def _accuracy() -> Column:
    return (_cell(0, 0) + _cell(1, 1)) / _rows()


@built_once
def _class_metrics(label: int) -> dict[str, Column]:
    true_positives = _cell(label, label)
    return {
        "precision": _divide_or_zero(true_positives, _predicted_count(label)),
        "recall": _divide_or_zero(true_positives, _actual_count(label)),
        "f1": _divide_or_zero(
            2 * true_positives, _predicted_count(label) + _actual_count(label)
        ),
    }


def _divide_or_zero(part: Column, total: Column) -> Column:
    return coalesce(try_divide(part, total), lit(0.0))
