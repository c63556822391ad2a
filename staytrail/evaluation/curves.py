"""ROC and precision-recall curves and the areas under them, with every distinct score as a threshold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from staytrail.evaluation.classes import MODEL, filter_valid_scores
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import with_running_totals

# The approximate metrics group scores into this many bins per unit of log-odds, up to this absolute log-odds value.
# That gives fewer than 42,000 bins per model, regardless of how many visitors it scored.
_BINS_PER_LOGIT = 512
_MAX_ABS_LOGIT = 40.0


def threshold_table(scores: DataFrame) -> DataFrame:
    """Compute metrics per model and distinct score threshold, with the model's AUC and average precision.

    Scores at or above the threshold are predicted positive.
    """
    points = materialize(_counts_by_threshold(scores))
    model_metrics = KeyedTable(
        materialize(points.groupBy(MODEL).agg(*_ranking_aggregates())), [MODEL]
    )
    return model_metrics.attach(points).select(
        MODEL,
        "threshold",
        _predicted_positives().alias("flagged"),
        col("running_hits").alias("true_positives"),
        col("running_misses").alias("false_positives"),
        _precision().alias("precision"),
        try_divide("running_hits", "total_hits").alias("recall"),
        try_divide("running_misses", "total_misses").alias("fpr"),
        "auc",
        "average_precision",
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """Return one ROC point per model and distinct score, with the model's exact ``auc``."""
    points = threshold_table(scores).withColumnRenamed("recall", "tpr")
    return points.select(
        MODEL, "threshold", "true_positives", "false_positives", "tpr", "fpr", "auc"
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Return one point per model and distinct score, with the model's non-interpolated ``average_precision``."""
    return threshold_table(scores).select(
        MODEL, "threshold", "flagged", "precision", "recall", "average_precision"
    )


def ranking_metrics(scores: DataFrame) -> DataFrame:
    """Return one row per model with visitor and converter counts and exact ``auc`` and ``average_precision``."""
    return _counts_by_threshold(scores).groupBy(MODEL).agg(*_ranking_aggregates())


def approximate_ranking_metrics(
    scores: DataFrame, tolerance: float = 0.004
) -> DataFrame:
    """Estimate ``ranking_metrics`` within ``tolerance`` from a score histogram instead of a full sort.

    Binning loses the order of distinct scores within a bin, but the bin's counts bound the resulting error. If a
    model's scores are so concentrated that the bound exceeds the tolerance, it falls back to the exact computation.
    """
    score = col("score")
    log_odds = coalesce(log(score) - log1p(-score), (2 * score - 1) * _MAX_ABS_LOGIT)
    score_bin = floor(greatest(log_odds, lit(-_MAX_ABS_LOGIT)) * _BINS_PER_LOGIT)
    cumulative_window = Window.partitionBy(MODEL).orderBy(desc("band"))
    estimates = materialize(
        filter_valid_scores(scores)
        .groupBy(MODEL, score_bin.alias("band"))
        .agg(*_outcome_counts(), (F.min(score) < F.max(score)).alias("mixed"))
        .withColumns(
            {
                f"running_{name}": F.sum(name).over(cumulative_window)
                for name in ("hits", "misses")
            }
        )
        .groupBy(MODEL)
        .agg(*_ranking_aggregates(), (_max_error_bound() <= tolerance).alias("certain"))
    )
    within_tolerance = estimates.filter("certain").drop("certain")
    fallback_models = KeyedTable(
        estimates.filter(~col("certain")).select(MODEL), [MODEL]
    )
    return (
        within_tolerance
        if fallback_models.is_empty
        else within_tolerance.unionByName(ranking_metrics(fallback_models.keep(scores)))
    )


def _max_error_bound() -> Column:
    """Bound the error in AUC and average precision over all orderings of the distinct scores within each bin."""
    positives = col("hits")
    negatives = col("misses")
    mixed_positives = when(col("mixed"), positives).otherwise(0.0)
    max_precision = try_divide("running_hits", _predicted_positives() - negatives)
    min_precision = (col("running_hits") - positives + 1) / (
        _predicted_positives() - positives + 1
    )
    return greatest(
        try_divide(
            F.sum(mixed_positives * negatives / 2),
            F.sum(positives).cast("double") * F.sum(negatives),
        ),
        try_divide(
            F.sum(mixed_positives * (max_precision - _precision())), F.sum(positives)
        ),
        try_divide(
            F.sum(mixed_positives * (_precision() - min_precision)), F.sum(positives)
        ),
        lit(0.0),
    )


def _counts_by_threshold(scores: DataFrame) -> DataFrame:
    """Count positives (``hits``) and negatives (``misses``) per model and threshold, with running and model totals."""
    counts = (
        filter_valid_scores(scores)
        .groupBy(MODEL, col("score").alias("threshold"))
        .agg(*_outcome_counts())
    )
    return with_running_totals(counts, [MODEL], desc("threshold"), ["hits", "misses"])


def _outcome_counts() -> list[Column]:
    return [
        count_if(col("conversion") == 1).alias("hits"),
        count_if(col("conversion") == 0).alias("misses"),
    ]


def _predicted_positives() -> Column:
    return col("running_hits") + col("running_misses")


def _precision() -> Column:
    return col("running_hits") / _predicted_positives()


def _ranking_aggregates() -> list[Column]:
    positives = col("hits")
    negatives = col("misses")
    # Each negative forms a concordant pair with every higher-scoring positive. Ties count as half a pair.
    concordant_pairs = F.sum(negatives * (col("running_hits") - positives / 2))
    return [
        F.sum(positives + negatives).alias("visitors"),
        F.sum(positives).alias("converters"),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        try_divide(F.sum(positives * _precision()), F.sum(positives)).alias(
            "average_precision"
        ),
    ]
