"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled texts without negative examples.

Unlabelled data is a mixture of positive (good) and negative (bad) texts. Given the class prior, the fraction of
positives, subtracting their contribution from the loss on the mixture gives an unbiased estimate of the loss on
negatives. A flexible model would overfit and drive that estimate below zero, so it is constrained to be non-negative
(Kiryo et al. 2017).
"""

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, shiftright, tanh, when

from staytrail.llm.batches import measure_texts, text_bytes
from staytrail.llm.quality.linear import (
    Gradient,
    GradientFn,
    LinearModel,
    MarginFn,
    Sample,
    LossDerivativeFn,
    required_batch_count,
    fit_linear_model,
    run_gradient_descent,
    logistic_slopes,
    sigmoid,
)
from staytrail.llm.quality.ngrams import NUM_FEATURES, Features, features
from staytrail.llm.sampling import SampleSize, draw
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize, new_scratch_path

_SCORE_BINS = 500

# Clip the estimated prior this far from 0 and 1, where one class would have zero weight.
_PRIOR_MARGIN = 0.01

# Target rows per task when aggregating a batch. With fewer rows, task startup overhead dominates.
_ROWS_PER_TASK = 400

# Each batching task writes one file per batch, so give it many rows to avoid small files.
_ROWS_PER_BATCHING_TASK = 50_000


@dataclass(frozen=True)
class Classifier:
    model: LinearModel
    prior: float


def fit_classifier(
    trusted: DataFrame,
    unlabelled: DataFrame,
    sample: SampleSize = SampleSize(),
    penalty: float = 1e-4,
) -> Classifier:
    """Fit a classifier on ``text`` that separates ``trusted`` rows from the low-quality rows in ``unlabelled``.

    Weights are fitted on a bounded ``sample`` of the trusted texts against all unlabelled texts, and the prior is
    estimated on both full tables. If the unlabelled texts do not fit in a sample, they are written once to the shared
    scratch directory and Spark aggregates their gradient. Duplicate texts count once throughout, so large duplicate
    groups do not bias the model. If either table has too few distinct texts for a two-fold split, the prior is 0.5 and
    every text that contains words scores 0.5.
    """
    trusted_sample = Sample.of(trusted, sample)
    unlabelled_sample = Sample.of(unlabelled, sample)
    fold_sizes = dict(
        unlabelled.select(draw().alias("draw"))
        .distinct()
        .groupBy(col("draw") % 2)
        .count()
        .collect()
    )
    if not all(trusted_sample.split(2)) or len(fold_sizes) < 2:
        return Classifier(LinearModel.constant(0.5), 0.5)

    def estimate_prior_with(*discriminators: LinearModel) -> float:
        return estimate_prior(*_score_histograms(trusted, unlabelled, *discriminators))

    if len(unlabelled_sample.vectors) == sum(fold_sizes.values()):
        folds = zip(trusted_sample.split(2), unlabelled_sample.split(2))
        prior = estimate_prior_with(
            *[fit_linear_model(*fold, logistic_slopes, 10 * penalty) for fold in folds]
        )
        return Classifier(
            fit_linear_model(
                trusted_sample.vectors,
                unlabelled_sample.vectors,
                non_negative_risk_derivatives(prior),
                penalty,
            ),
            prior,
        )

    batches = _split_into_batches(
        unlabelled,
        unlabelled_sample.population,
        required_batch_count(sum(fold_sizes.values())),
    )

    # The discriminators also need all texts: their false positives inflate the prior, which then leads the risk to
    # keep treating those texts as positive.
    prior = estimate_prior_with(
        *run_gradient_descent(
            trusted_sample.split(2), _logistic_gradients(batches), 10 * penalty
        )
    )
    return Classifier(
        run_gradient_descent(
            [trusted_sample.vectors], _non_negative_gradients(batches, prior), penalty
        )[0],
        prior,
    )


def score_quality(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 (higher is better), without a shuffle.

    The score depends only on the full text, so duplicates get the same score. A null or empty text scores 0.
    """
    return measure_texts(
        docs, lambda text: (classifier.model.probability(text),), "score double"
    )


def estimate_prior(trusted_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the positive fraction of unlabelled rows from histograms of a score that is higher for trusted rows.

    Above a threshold that no negative reaches, the fraction of unlabelled rows is the prior times the fraction of
    trusted rows. The threshold that minimizes the upper confidence bound on that ratio is used (Garg et al. 2021).
    """
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (trusted_counts, unlabelled_counts)
    )
    trusted_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_counts, unlabelled_counts)
    )
    trusted_tail, unlabelled_tail = (
        trusted_tail[trusted_tail > 0],
        unlabelled_tail[trusted_tail > 0],
    )
    best_index = np.argmin((unlabelled_tail + error_bound) / trusted_tail)
    return float(
        np.clip(
            unlabelled_tail[best_index] / trusted_tail[best_index],
            _PRIOR_MARGIN,
            1 - _PRIOR_MARGIN,
        )
    )


def non_negative_risk_derivatives(prior: float) -> LossDerivativeFn:
    """Return the derivative function of the class-balanced non-negative risk under the sigmoid loss.

    When a batch's estimated risk on negatives is below zero, that term is clipped and gradient ascent is applied to it.
    """

    def compute_derivatives(
        trusted_margins: np.ndarray, unlabelled_margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = sigmoid(unlabelled_margins)
        return _risk_derivatives(
            prior,
            sigmoid(trusted_margins),
            scores.mean(),
            scores * (1 - scores) / len(scores),
        )

    return compute_derivatives


def _risk_derivatives(
    prior: float,
    trusted_scores: np.ndarray,
    unlabelled_mean: float,
    unlabelled_mean_grad: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the risk derivatives from the trusted scores, the mean unlabelled score and the gradient of that mean."""
    trusted_mean_grad = trusted_scores * (1 - trusted_scores) / len(trusted_scores)
    negative_class_risk = (unlabelled_mean - prior * trusted_scores.mean()) / (
        1 - prior
    )
    trusted_grad = -prior * trusted_mean_grad / (1 - prior)
    unlabelled_grad = unlabelled_mean_grad / (1 - prior)
    if negative_class_risk < 0:
        return -trusted_grad / 2, -unlabelled_grad / 2
    return (trusted_grad - trusted_mean_grad) / 2, unlabelled_grad / 2


def _split_into_batches(docs: DataFrame, rows: int, count: int) -> list[DataFrame]:
    """Split all texts into ``count`` random batches that can be read independently.

    Each row includes its fold (``half``) and the number of occurrences of its text (``copies``).
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(docs.sparkSession, "batches")
    texts = docs.select(text_bytes().alias("text"), draw().alias("draw"))
    # Counting duplicates shuffles only the hashes, whereas deduplicating would shuffle the texts.
    duplicate_counts = materialize(
        texts.groupBy("draw")
        .agg(F.count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    counted_df = (
        KeyedTable(duplicate_counts, ["draw"]).attach(texts).fillna(1, "copies")
    )
    batched_df = counted_df.withColumns(
        {"half": col("draw") % 2, "batch": shiftright("draw", 1) % count}
    )
    parallelism = spark.sparkContext.defaultParallelism
    batched_df.drop("draw").coalesce(
        max(parallelism, rows // _ROWS_PER_BATCHING_TASK)
    ).write.partitionBy("batch").parquet(scratch_path)
    num_tasks = min(1 + rows // (count * _ROWS_PER_TASK), parallelism)
    reader = spark.read.schema("text binary, copies long, half long")
    return [
        reader.parquet(f"{scratch_path}/batch={batch_id}").coalesce(num_tasks)
        for batch_id in range(count)
    ]


def _logistic_gradients(batches: list[DataFrame]) -> GradientFn:
    """Return the log loss gradient function for trusted versus unlabelled texts, using one batch per step."""

    def compute_gradients(
        step: int, trusted: list[list[Features]], models: list[MarginFn]
    ) -> list[Gradient]:
        means = _batch_means(batches[step % len(batches)], models, lambda score: score)
        return [
            (
                [*positives, mean_features],
                np.append(
                    -sigmoid(-margin_fn(positives)) / len(positives), mean_derivative
                )
                / 2,
            )
            for positives, margin_fn, (mean_features, _, mean_derivative) in zip(
                trusted, models, means
            )
        ]

    return compute_gradients


def _non_negative_gradients(batches: list[DataFrame], prior: float) -> GradientFn:
    """Return the non-negative risk gradient function for trusted versus unlabelled texts, using one batch per step."""

    def compute_gradients(
        step: int, trusted: list[list[Features]], models: list[MarginFn]
    ) -> list[Gradient]:
        means = _batch_means(
            batches[step % len(batches)], models, lambda score: score * (1 - score)
        )
        return [
            (
                [*positives, mean_features],
                np.concatenate(
                    _risk_derivatives(
                        prior,
                        sigmoid(margin_fn(positives)),
                        mean_score,
                        np.array([mean_derivative]),
                    )
                ),
            )
            for positives, margin_fn, (
                mean_features,
                mean_score,
                mean_derivative,
            ) in zip(trusted, models, means)
        ]

    return compute_gradients


def _batch_means(
    batch: DataFrame, models: list[MarginFn], slope: Callable[[float], float]
) -> list[tuple[Features, float, float]]:
    """Compute ``_means_from_totals`` over the whole batch for one model, or over each model's own fold for two."""
    # Broadcast explicitly: if captured in the closure, the weights from every step would stay on the driver's disk
    # until the application ends.
    broadcast_models = batch.sparkSession.sparkContext.broadcast(models)
    try:
        partial_sums = batch.mapInArrow(
            partial(_partition_sums, broadcast_models, slope),
            "at binary, totals binary",
        ).collect()
    finally:
        broadcast_models.destroy()
    totals = np.zeros(len(models) * (NUM_FEATURES + 3))
    for row in partial_sums:
        totals[np.frombuffer(row.at, np.int32)] += np.frombuffer(row.totals)
    return [
        _means_from_totals(model_totals)
        for model_totals in np.split(totals, len(models))
    ]


def _means_from_totals(totals: np.ndarray) -> tuple[Features, float, float]:
    """Return the derivative-weighted mean feature vector, the mean score and the mean derivative."""
    indices, (score_sum, derivative_sum, text_count) = (
        np.flatnonzero(totals[:NUM_FEATURES] != 0),
        totals[NUM_FEATURES:],
    )
    # Round to single precision to mask differences caused by summation order.
    return (indices, np.float32(totals[indices] / derivative_sum)), *np.float32(
        [score_sum / text_count, derivative_sum / text_count]
    ).tolist()


def _partition_sums(
    shared: Broadcast[list[MarginFn]],
    slope: Callable[[float], float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the derivative-weighted features, scores, derivatives and text counts of a partition for each model."""
    _freeze_worker_gc()
    models = shared.value
    totals = np.zeros((len(models), NUM_FEATURES + 3))
    for batch in batches:
        for text, occurrences, fold in zip(
            batch["text"], batch["copies"].to_pylist(), batch["half"].to_pylist()
        ):
            margin_fn = models[fold % len(models)]
            model_totals = totals[fold % len(models)]
            indices, values = vector = features(text.as_py())
            score = sigmoid(float(margin_fn([vector])[0]))
            np.add.at(model_totals, indices, slope(score) / occurrences * values)
            model_totals[NUM_FEATURES:] += (
                score / occurrences,
                slope(score) / occurrences,
                1 / occurrences,
            )
    nonzero_indices = np.flatnonzero(totals != 0).astype(np.int32)
    yield pa.record_batch(
        {
            "at": [nonzero_indices.tobytes()],
            "totals": [totals.take(nonzero_indices).tobytes()],
        }
    )


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from the garbage collection that runs after each of a worker's many short tasks."""
    gc.collect()
    gc.freeze()


def _score_histograms(
    trusted: DataFrame, unlabelled: DataFrame, *discriminators: LinearModel
) -> list[np.ndarray]:
    """Build a score histogram of the distinct texts in each table. Texts present in both tables are scored once."""
    unlabelled_bins = materialize(_score_bins(unlabelled, *discriminators))
    trusted_texts = trusted.select("text", draw().alias("draw"))
    trusted_bins = materialize(
        trusted_texts.select("draw")
        .distinct()
        .join(unlabelled_bins.hint("merge"), "draw", "left")
    )
    unscored_keys = KeyedTable(
        trusted_bins.filter(isnull("bin")).select("draw"), ["draw"]
    )
    if not unscored_keys.is_empty:
        trusted_bins = trusted_bins.dropna().unionByName(
            _score_bins(unscored_keys.keep(trusted_texts), *discriminators)
        )
    histograms = [
        dict(df.groupBy("bin").count().collect())
        for df in (trusted_bins, unlabelled_bins)
    ]
    return [
        np.array([histogram.get(index, 0) for index in range(_SCORE_BINS)])
        for histogram in histograms
    ]


def _score_bins(
    docs: DataFrame, even_model: LinearModel, odd_model: LinearModel
) -> DataFrame:
    """Return each distinct text's ``draw`` and score ``bin``, using the discriminator trained on the other fold."""

    def compute_margins(text: bytes) -> tuple[float, float]:
        vector = features(text)
        return even_model.margin(vector), odd_model.margin(vector)

    scored_df = measure_texts(
        docs.select("text"), compute_margins, "of_even double, of_odd double"
    )
    out_of_fold_margin = when(draw() % 2 == 0, col("of_odd")).otherwise(col("of_even"))
    score_bin = F.round(
        (1 + tanh(out_of_fold_margin / 2)) / 2 * (_SCORE_BINS - 1)
    ).cast("int")
    return scored_df.select(draw().alias("draw"), score_bin.alias("bin")).distinct()
