import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from staytrail.features.encoding import FeatureSet
from staytrail.names import ACTIVITY_METRICS
from staytrail.segments import profiles
from staytrail.segments.clustering import (
    SEGMENT_ATTRIBUTES,
    Audience,
    assign_segments,
    compute_elbow_curve,
    with_centre_distance,
)
from staytrail.segments.silhouette import estimate_silhouette_scores
from staytrail.tables.queries import build_users
from staytrail.tables.users import user_table
from tests.builders import make_event, make_events_df
from tests.checks import (
    pairwise_distances,
    feature_matrix,
    collect_sorted_rows,
    to_pandas,
)


@pytest.fixture(scope="module")
def audience(spark, sample_folder):
    return Audience.of(build_users(spark, sample_folder))


def standardised(users_pdf):
    points = feature_matrix(
        users_pdf,
        users_pdf,
        FeatureSet(
            tuple(SEGMENT_ATTRIBUTES.values()), ACTIVITY_METRICS, drop_first=True
        ),
    )
    return ((points - points.mean()) / points.std(ddof=0)).fillna(0)


def exact_silhouette(users_pdf):
    distance_sums = (
        pd.DataFrame(pairwise_distances(standardised(users_pdf).to_numpy()))
        .groupby(users_pdf.cluster)
        .sum()
        .to_numpy()
        .T
    )
    cluster_sizes = np.bincount(users_pdf.cluster)
    is_own_cluster = np.eye(distance_sums.shape[1], dtype=bool)[users_pdf.cluster]
    intra_dist = distance_sums[is_own_cluster] / np.maximum(
        cluster_sizes[users_pdf.cluster] - 1, 1
    )
    inter_dist = np.where(is_own_cluster, np.inf, distance_sums / cluster_sizes).min(
        axis=1
    )
    return np.where(
        cluster_sizes[users_pdf.cluster] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()


def test_assigns_nearest_centroid_and_matches_elbow_curve(audience):
    users_pdf = to_pandas(
        with_centre_distance(assign_segments(audience)).drop("features")
    )
    points = standardised(users_pdf)
    centroids = points.groupby(users_pdf.cluster).mean().to_numpy()
    squared_distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert users_pdf.country_bucket.nunique() == users_pdf.brand_bucket.nunique() == 11
    np.testing.assert_allclose(
        users_pdf.squared_distance,
        squared_distances[users_pdf.cluster, users_pdf.index],
        atol=1e-7,
    )
    assert (squared_distances.argmin(axis=0) == users_pdf.cluster).mean() >= 0.99

    k2_row, k6_row = compute_elbow_curve(audience, [2, 6]).orderBy("k").collect()
    assert k2_row[1:4] == (len(users_pdf), *sorted(np.bincount(users_pdf.cluster)))
    assert k2_row.total_sum_squares == pytest.approx((points**2).sum().sum())
    assert k2_row.inertia == pytest.approx(users_pdf.squared_distance.sum())
    assert k6_row.inertia < k2_row.inertia < k2_row.total_sum_squares


def test_retries_fit_when_inertia_increases_with_k(audience, monkeypatch):
    original_fit, fit_calls = Audience._fit, []

    def fit_with_poor_first_init(self, count, attempt):
        fit_calls.append((count, attempt))
        if (count, attempt) == (3, 0):
            return KMeans(
                k=3, predictionCol="cluster_of_3", initMode="random", maxIter=1, seed=1
            ).fit(self.rows)
        return original_fit(self, count, attempt)

    monkeypatch.setattr(Audience, "_fit", fit_with_poor_first_init)
    inertia = dict(
        collect_sorted_rows(compute_elbow_curve(audience, [2, 3]), "k", "inertia")
    )
    assert inertia[3] < inertia[2]
    assert (3, 1) in fit_calls and (2, 1) not in fit_calls


def test_silhouette_estimate_is_within_tolerance(audience):
    expected = {
        k: exact_silhouette(to_pandas(assign_segments(audience, k).drop("features")))
        for k in (2, 5)
    }
    for tolerance in (1e-5, 0.03):
        actual = dict(
            collect_sorted_rows(
                estimate_silhouette_scores(audience, [2, 5], tolerance),
                "k",
                "silhouette",
            )
        )
        assert actual == pytest.approx(expected, abs=tolerance)


def test_segments_are_independent_of_partitioning(
    spark, sample_folder, audience, many_partitions
):
    repartitioned = Audience.of(build_users(spark, sample_folder).repartition(5))
    columns = ("user_pseudo_id", "cluster")
    assert collect_sorted_rows(
        assign_segments(repartitioned, 4), *columns
    ) == collect_sorted_rows(assign_segments(audience, 4), *columns)


def test_profiles_match_pandas(audience):
    segmented_df = assign_segments(audience, 3)
    users_pdf = to_pandas(segmented_df.drop("features"))
    clusters = users_pdf.groupby("cluster")
    stats_pdf = (
        to_pandas(profiles.metric_profile(segmented_df))
        .set_index(["metric", "cluster"])
        .sort_index()
    )
    for metric in ACTIVITY_METRICS:
        np.testing.assert_allclose(
            stats_pdf.loc[metric].loc[:, "visitors":"maximum"],
            clusters[metric].describe(),
        )
    expected_rates = clusters.converted.agg(["size", "sum", "mean"]).reset_index()
    np.testing.assert_allclose(
        collect_sorted_rows(profiles.conversion_rates(segmented_df)), expected_rates
    )
    counts = profiles.category_counts(segmented_df).collect()
    assert sum(row.visitors for row in counts) == 3 * len(users_pdf)
    for row in counts:
        category_pdf = users_pdf[
            users_pdf[SEGMENT_ATTRIBUTES[row.dimension]] == row.category
        ]
        assert (row.visitors, row.category_visitors) == (
            (category_pdf.cluster == row.cluster).sum(),
            len(category_pdf),
        )


@pytest.mark.parametrize(
    ("views", "counts"),
    [([], []), ([1, 1, 1], []), ([1] * 40 + [2, 3, 300], [2, 3, 4])],
)
def test_cluster_count_never_exceeds_distinct_feature_vectors(spark, views, counts):
    events_df = make_events_df(
        spark,
        [
            make_event(f"visitor {i}")
            for i, num_views in enumerate(views)
            for _ in range(num_views)
        ],
    )
    small_audience = Audience.of(user_table(events_df))
    assert [
        (row.k, row.smallest_cluster)
        for row in compute_elbow_curve(small_audience).orderBy("k").collect()
    ] == [(k, 1) for k in counts]
    assert (
        sorted(row.k for row in estimate_silhouette_scores(small_audience).collect())
        == counts
    )
    clusters = [
        row.cluster
        for row in with_centre_distance(assign_segments(small_audience)).collect()
    ]
    assert (len(clusters), len(set(clusters))) == (len(views), min(2, len(set(views))))
