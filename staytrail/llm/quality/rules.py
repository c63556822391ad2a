"""Document quality filtering with fixed thresholds on text statistics and a calibrated logistic regression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from staytrail.functions.naming import unique_column_name
from staytrail.llm.batches import measure_texts
from staytrail.llm.hashing import ngram_hashes, word_hashes
from staytrail.llm.quality.linear import (
    LinearModel,
    Sample,
    fit_linear_model,
    logistic_slopes,
    sigmoid,
)
from staytrail.llm.sampling import SampleSize

SYMBOLS = b"#*$%&|<>"

# The sample is split into this many folds. One is held out of the initial fit and used for calibration.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Thresholds:
    least_words: int = 50
    most_repeated_percent: int = 50
    least_probability: float = 0.5


def fit_quality_model(
    labelled: DataFrame, sample: SampleSize = SampleSize(), penalty: float = 1e-4
) -> LinearModel:
    """Fit a calibrated logistic regression that predicts ``label == 1`` from the n-grams of ``text``.

    Training uses one bounded ``sample`` per class. Margins are calibrated by Platt scaling on texts held out of an
    initial fit, weighted to the class proportions of the full dataset. If either class has too few texts, a constant
    model that predicts 0.5 is returned. Rows with a null label are ignored.
    """
    good, bad = (
        Sample.of(labelled.filter(condition), sample)
        for condition in (col("label") == 1, col("label") != 1)
    )
    (good_holdout, good_train), (bad_holdout, bad_train) = good.split(
        _CALIBRATION_FOLDS
    ), bad.split(_CALIBRATION_FOLDS)
    if not (good_train and bad_train):
        return LinearModel.constant(0.5)
    initial_model = fit_linear_model(good_train, bad_train, logistic_slopes, penalty)
    margins = [
        np.array([initial_model.margin(vector) for vector in holdout])
        for holdout in (good_holdout, bad_holdout)
    ]
    slope, intercept = platt_scaling(
        *margins, good.population / (good.population + bad.population)
    )
    model = fit_linear_model(good.vectors, bad.vectors, logistic_slopes, penalty)
    return LinearModel(
        model.weights * np.float32(slope), model.bias * slope + intercept
    )


def platt_scaling(
    good_margins: np.ndarray, bad_margins: np.ndarray, good_share: float
) -> tuple[float, float]:
    """Return the slope and intercept that map a class-balanced model's margins to log-odds (Platt 1999).

    A weak prior regularizes the slope towards 1 and the intercept towards the class log-odds, which keeps both finite
    when the classes are perfectly separable.
    """
    prior_mean = np.array([1.0, np.log(good_share / (1 - good_share))])
    if not (len(good_margins) and len(bad_margins)):
        return float(prior_mean[0]), float(prior_mean[1])
    counts = np.array([len(good_margins), len(bad_margins)])
    inputs = np.stack(
        [np.concatenate([good_margins, bad_margins]), np.ones(counts.sum())], axis=1
    )
    targets = np.repeat([1.0, 0.0], counts)
    weights = np.repeat(
        counts.sum() * np.array([good_share, 1 - good_share]) / counts, counts
    )
    params = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ params)
        gradient = (
            inputs.T @ (weights * (probabilities - targets)) + params - prior_mean
        )
        hessian = inputs.T * (
            weights * probabilities * (1 - probabilities)
        ) @ inputs + np.eye(2)
        params -= np.linalg.solve(hessian, gradient)
    return float(params[0]), float(params[1])


def evaluate_quality(
    docs: DataFrame, model: LinearModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the ``text_counts`` columns, the model's ``probability``, ``base_failed`` and ``kept``, without a shuffle.

    ``base_failed`` flags texts with too few words or too many repeated words. ``kept`` flags the remaining texts whose
    probability meets the threshold. A null or empty text has all counts 0 and fails. Texts are never truncated, and
    each row is evaluated independently, including duplicates.
    """
    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"
    metrics_df = measure_texts(
        docs, lambda text: (*text_counts(text), model.probability(text)), schema
    )
    word_count = col("n_words")
    repeat_count = col("n_repeat_words")
    fails_rules = (word_count < thresholds.least_words) | (
        100 * repeat_count > thresholds.most_repeated_percent * word_count
    )
    passes_model = col("probability") >= thresholds.least_probability
    return metrics_df.withColumns(
        {"base_failed": fails_rules, "kept": ~fails_rules & passes_model}
    )


def drop_low_quality(
    docs: DataFrame, model: LinearModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    struct_col = unique_column_name("_others", docs)
    packed_df = docs.select(
        struct("*").withField("text", lit(0)).alias(struct_col), "text"
    )
    filtered_df = evaluate_quality(packed_df, model, thresholds).filter("kept")
    return filtered_df.select(
        col(struct_col).withField("text", col("text")).alias("row")
    ).select("row.*")


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, ``SYMBOLS``, duplicate lines, and words covered by a repeated trigram.

    Words are split on ASCII whitespace. A line is a duplicate if it is not blank and equals an earlier line.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    _, trigram_ids, occurrences = np.unique(
        ngram_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words), bool)
    for offset in range(3):
        is_repeated[offset : offset + len(trigram_ids)] |= occurrences[trigram_ids] > 1
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(is_repeated.sum()),
    )
