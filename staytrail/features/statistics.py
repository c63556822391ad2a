"""Significance and collinearity statistics for numeric features. Each aggregates once and collects only moments."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, struct, var_pop, when

from staytrail.functions.student_t import two_sided_p_value
from staytrail.operators.summaries import create_small_df

SIGNIFICANCE_LEVEL = 0.01

# A feature is treated as perfectly collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def t_tests(
    df: DataFrame,
    label_col: str,
    metrics: Sequence[str],
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run a two-sided, pooled-variance t-test on each metric (class 1 minus class 0). Undefined results are null."""

    def class_moments(metric: str, label: int) -> Column:
        value = when(F.col(label_col) == label, F.col(metric))
        return struct(
            count(value).alias("size"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
        )

    moments = df.agg(
        *[
            array(class_moments(metric, 1), class_moments(metric, 0))
            for metric in metrics
        ]
    ).first()
    results = [
        (
            metric,
            positive.size,
            negative.size,
            positive.mean,
            negative.mean,
            *_t_test(positive, negative, alpha),
        )
        for metric, (positive, negative) in zip(metrics, moments, strict=True)
    ]
    return create_small_df(
        df.sparkSession,
        results,
        "metric string, converters bigint, others bigint, converter_mean double, other_mean double, "
        "t_statistic double, p_value double, significant boolean",
    )


def _t_test(
    first: Row, second: Row, alpha: float
) -> tuple[float, float, bool] | tuple[None, None, None]:
    if not (first.size and second.size and (first.variance or second.variance)):
        return None, None, None
    dof = first.size + second.size - 2
    pooled_variance = (
        first.size * first.variance + second.size * second.variance
    ) / dof
    t = (first.mean - second.mean) / math.sqrt(
        pooled_variance * (1 / first.size + 1 / second.size)
    )
    p_value = two_sided_p_value(t, dof)
    return t, p_value, p_value < alpha


def variance_inflation(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the VIF, 1 / (1 - R^2), of each feature in each set; null if it is constant or perfectly collinear."""
    features = sorted(
        {feature for subset in feature_sets.values() for feature in subset}
    )
    pairs = list(combinations_with_replacement(features, 2))
    covariance = np.zeros((len(features), len(features)))
    for (left, right), value in zip(
        pairs, df.agg(*[covar_pop(*pair) for pair in pairs]).first(), strict=True
    ):
        row = features.index(left)
        column = features.index(right)
        covariance[row, column] = covariance[column, row] = value or 0.0
    results = [
        (
            set_name,
            feature,
            _compute_vif(
                covariance,
                features.index(feature),
                [features.index(col) for col in subset],
            ),
        )
        for set_name, subset in feature_sets.items()
        for feature in subset
    ]
    return create_small_df(
        df.sparkSession, results, "feature_set string, feature string, vif double"
    )


def _compute_vif(
    covariance: np.ndarray, target_idx: int, feature_indices: Sequence[int]
) -> float | None:
    stddev = np.sqrt(covariance.diagonal())
    if stddev[target_idx] == 0:
        return None
    indices = [
        target_idx,
        *[i for i in feature_indices if i != target_idx and stddev[i] > 0],
    ]
    correlation = covariance[np.ix_(indices, indices)] / np.outer(
        stddev[indices], stddev[indices]
    )
    # Unlike matrix inversion, least squares still works when the other features are collinear.
    coefficients = np.linalg.lstsq(
        correlation[1:, 1:], correlation[1:, 0], rcond=1e-14
    )[0]
    unexplained = min(1.0, 1 - float(correlation[0, 1:] @ coefficients))
    return 1 / unexplained if unexplained >= _COLLINEARITY_TOLERANCE else None
