"""Estimate the mean Euclidean silhouette score (Rousseeuw, 1987) without computing all pairwise distances.

A seeded random sample is compared with all visitors, for all values of k in one pass. This gives each sampled
point's exact score, and their mean is an unbiased estimate whose error does not grow with the number of visitors.
MLlib's evaluator is not equivalent: it uses squared distances, which produce a different score.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    map_values,
    stddev_pop,
    try_divide,
    when,
)

from staytrail.functions.matrices import to_matrix
from staytrail.operators.summaries import create_small_df
from staytrail.segments.clustering import CANDIDATE_CLUSTER_COUNTS, Audience

# Initial sample size for estimating the score variance, and the number of standard errors the tolerance must cover.
_PILOT_SAMPLE_SIZE = 1024
_STANDARD_ERRORS = 4

_ROWS_PER_STEP = 512


def estimate_silhouette_scores(
    audience: Audience,
    k_values: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    tolerance: float = 0.03,
) -> DataFrame:
    """Estimate the mean silhouette score for each ``k`` to within ``tolerance`` of the exact value.

    The sample grows until four estimated standard errors are within the tolerance, or it includes every visitor.
    """
    k_values, estimates = audience.possible_counts(k_values), []
    if k_values:
        points = audience.clustered(k_values).select(
            "lot",
            vector_to_array("features").alias("point"),
            map_values("clusters").alias("clusters"),
        )
        sample_size, required_size = 0, _PILOT_SAMPLE_SIZE
        while sample_size < min(required_size, audience.visitors):
            sample_size = min(max(required_size, 2 * sample_size), audience.visitors)
            estimates = _compute_sample_silhouettes(
                points, k_values, sample_size
            ).collect()
            required_size = math.ceil(
                (_STANDARD_ERRORS * max(row.spread for row in estimates) / tolerance)
                ** 2
            )
    rows = [(row.k, audience.visitors, row.silhouette) for row in sorted(estimates)]
    return create_small_df(
        audience.rows.sparkSession, rows, "k int, visitors bigint, silhouette double"
    )


def _compute_sample_silhouettes(
    points: DataFrame, k_values: Sequence[int], sample_size: int
) -> DataFrame:
    """Compute the mean (``silhouette``) and standard deviation (``spread``) of the sample's scores for each ``k``."""
    sample = points.orderBy("lot").limit(sample_size).toArrow()
    sample_points = to_matrix(sample["point"])
    sample_clusters = to_matrix(sample["clusters"])

    def sum_partition_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _distance_sums(batches, k_values, sample_points, sample_clusters)

    is_own_cluster = col("own")
    size = col("size")
    distance = col("distance")
    intra_dist = F.max(when(is_own_cluster, try_divide(distance, size - 1)))
    inter_dist = F.min(when(~is_own_cluster, distance / size))
    silhouette = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    return (
        points.mapInArrow(
            sum_partition_distances,
            "k long, probe long, cluster long, own boolean, size long, distance double",
        )
        .groupBy("k", "probe", "cluster", "own")
        .agg(F.sum(size).alias("size"), F.sum(distance).alias("distance"))
        .groupBy("k", "probe")
        .agg(silhouette.alias("own"))
        .groupBy("k")
        .agg(
            F.round(avg("own"), 6).alias("silhouette"),
            F.round(stddev_pop("own"), 3).alias("spread"),
        )
    )


def _distance_sums(
    batches: Iterator[pa.RecordBatch],
    k_values: Sequence[int],
    sample_points: np.ndarray,
    sample_clusters: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's member count and sum of member distances for each k, cluster and sampled point."""
    k_indices = np.repeat(np.arange(len(k_values)), k_values)
    cluster_ids = np.concatenate([np.arange(k) for k in k_values])
    sizes = np.zeros(len(cluster_ids), np.int64)
    sums = np.zeros((len(cluster_ids), len(sample_points)))
    sample_sq_norms = (sample_points**2).sum(axis=1)
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_STEP):
            chunk = batch.slice(start, _ROWS_PER_STEP)
            points = to_matrix(chunk["point"])
            is_member = to_matrix(chunk["clusters"])[:, k_indices] == cluster_ids
            sq_distances = -2 * points @ sample_points.T
            sq_distances += sample_sq_norms
            sq_distances += (points**2).sum(axis=1, keepdims=True)
            sums += is_member.T.astype(float) @ np.sqrt(
                np.abs(sq_distances, out=sq_distances), out=sq_distances
            )
            sizes += is_member.sum(axis=0)
    row_indices, sample_indices = np.indices(sums.shape).reshape(2, -1)
    yield pa.record_batch(
        {
            "k": np.array(k_values)[k_indices[row_indices]],
            "probe": sample_indices,
            "cluster": cluster_ids[row_indices],
            "own": sample_clusters[sample_indices, k_indices[row_indices]]
            == cluster_ids[row_indices],
            "size": sizes[row_indices],
            "distance": sums.ravel(),
        }
    )
