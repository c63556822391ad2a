import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string

from staytrail.features import neighbours, queries, statistics
from staytrail.features.datasets import CONVERSION_FEATURES
from staytrail.features.encoding import Encoding, FeatureSet
from staytrail.features.neighbours import nearest_neighbours
from staytrail.features.oversampling import synthetic_feature_rows
from staytrail.features.splits import ShuffledClasses
from staytrail.functions.matrices import to_lists
from staytrail.operators.summaries import create_small_df
from tests.builders import from_pandas, make_labelled_visitors
from tests.checks import (
    pairwise_distances,
    feature_matrix,
    collect_sorted_rows,
    to_pandas,
)

UNSCALED_FEATURES = replace(CONVERSION_FEATURES, drop_first=True, standardize=False)


def test_encoding_handles_unseen_null_and_constant_values(spark, tmp_path):
    schema = "kind string, size int, same double"
    train_rows = [
        ("\uffee", 1, 0.1),
        ("\U0001f600", 3, 0.1),
        ("", None, 0.1),
        (None, None, 0.1),
    ]
    train_df = create_small_df(spark, train_rows, schema)
    encoding = Encoding.fit(
        train_df, FeatureSet(("kind",), ("size", "same"), drop_first=True)
    )
    assert encoding.names == ["kind_\uffee", "kind_\U0001f600", "size", "same"]
    encoding.save(str(tmp_path))
    loaded = Encoding.load(spark, str(tmp_path))
    assert (loaded.names, loaded.numbers) == (encoding.names, encoding.numbers)
    test_df = create_small_df(
        spark, [("\U0001f600", 1, 0.1), ("new", 3, 9.0), (None, None, None)], schema
    )
    for fitted in (encoding, loaded):
        vectors = [
            list(row.features) for row in fitted.with_features(test_df).collect()
        ]
        assert vectors == [[0, 1, -1, 0], [0, 0, 1, 0], [0, 0, -4, 0]]


@pytest.mark.parametrize("drop_first", [False, True])
def test_one_hot_encoding_handles_high_cardinality(spark, drop_first):
    categorical_cols = format_string("%05d", "id").alias("kind"), (col("id") % 2).cast(
        "string"
    ).alias("side")
    df = spark.range(25_000).select(*categorical_cols, col("id").alias("size"))
    encoding = Encoding.fit(
        df, FeatureSet(("kind", "side"), ("size",), drop_first, standardize=False)
    )
    names = [f"kind_{i:05d}" for i in range(drop_first, 25_000)] + [
        "side_0",
        "side_1",
        "size",
    ][drop_first:]
    assert encoding.names == names
    for row in encoding.with_features(df).collect():
        expected = {f"kind_{row.kind}": 1, f"side_{row.side}": 1, "size": row.size}
        if drop_first:
            expected = {
                name: value
                for name, value in expected.items()
                if name not in ("kind_00000", "side_0")
            }
        assert {
            names[index]: value
            for index, value in zip(row.features.indices, row.features.values)
        } == expected


def test_splits_and_folds_are_stratified_and_independent_of_order_and_partitioning(
    spark, many_partitions
):
    visitors = make_labelled_visitors(1003)

    def assign_splits_and_folds(df, seed=42):
        shuffled = ShuffledClasses.of(df, "conversion", seed)
        assigned_df = shuffled.rows.select(
            "user_pseudo_id", "conversion", shuffled.split(0.2), shuffled.fold(5)
        )
        return to_pandas(assigned_df).sort_values("user_pseudo_id", ignore_index=True)

    actual = assign_splits_and_folds(from_pandas(spark, visitors))
    for _, class_rows in actual.groupby("conversion"):
        assert abs((class_rows.split == "test").sum() - 0.2 * len(class_rows)) <= 0.5
        assert set(class_rows.fold) == {1, 2, 3, 4, 5}
        assert np.ptp(class_rows.fold.value_counts()) <= 1
    assert abs(np.corrcoef(actual.index, actual.split == "test")[0, 1]) < 0.1
    assert actual.equals(
        assign_splits_and_folds(from_pandas(spark, visitors[::-1]).repartition(3))
    )
    assert not actual.equals(
        assign_splits_and_folds(from_pandas(spark, visitors), seed=7)
    )


def test_t_test_matches_known_values_and_is_null_when_undefined(spark):
    df = create_small_df(
        spark,
        [(int(x > 3), x, 0.1) for x in range(1, 7)],
        "label int, x int, same double",
    )
    varying, constant = statistics.t_tests(df, "label", ["x", "same"]).collect()
    assert varying[1:] == pytest.approx(
        (3, 3, 5.0, 2.0, 3.674235, 0.021312, False), abs=1e-6
    )
    assert constant[5:] == (None, None, None)
    single_class = statistics.t_tests(df.filter("label = 0"), "label", ["x"]).first()
    assert single_class[1:] == (0, 3, None, 2.0, None, None, None)


def test_vif_and_t_statistics_match_least_squares(spark, sample_folder):
    visitors = to_pandas(queries.conversion_dataset(spark, sample_folder))

    def unexplained_variance_ratio(target, predictors):
        design_matrix = visitors[predictors].assign(intercept=1).to_numpy(float)
        rss = np.linalg.lstsq(design_matrix, visitors[target].to_numpy(float))[1][0]
        return rss / visitors[target].var(ddof=0) / len(visitors)

    vifs = to_pandas(queries.feature_vif(spark, sample_folder))
    assert len(vifs) == 13
    for _, group in vifs.groupby("feature_set"):
        expected = [
            1
            / unexplained_variance_ratio(
                name, [other for other in group.feature if other != name]
            )
            for name in group.feature
        ]
        assert list(group.vif) == pytest.approx(expected, rel=1e-7)
    for row in queries.conversion_t_test(spark, sample_folder).collect():
        explained_to_residual_ratio = (
            1 / unexplained_variance_ratio(row.metric, ["conversion"]) - 1
        )
        assert row.t_statistic**2 == pytest.approx(
            (len(visitors) - 2) * explained_to_residual_ratio
        )


def test_vif_is_null_for_constant_and_collinear_features(spark):
    visitors = make_labelled_visitors(200)
    visitors["total"] = visitors.num_views + visitors.num_scrolls
    feature_sets = {
        "redundant": ["refund", "num_views", "num_scrolls", "total", "num_events"],
        "plain": ["num_views", "num_scrolls", "num_events"],
        "alone": ["num_views"],
    }
    vifs = {
        row[:2]: row.vif
        for row in statistics.variance_inflation(
            from_pandas(spark, visitors), feature_sets
        ).collect()
    }
    assert [vifs["redundant", name] for name in feature_sets["redundant"][:4]] == [
        None
    ] * 4
    assert vifs["redundant", "num_events"] == pytest.approx(vifs["plain", "num_events"])
    assert vifs["alone", "num_views"] == 1


@pytest.mark.parametrize(
    "features",
    [CONVERSION_FEATURES, UNSCALED_FEATURES],
    ids=["standardised", "unscaled"],
)
def test_nearest_neighbours_approximate_brute_force_with_many_duplicates(
    spark, features, many_partitions
):
    visitors = (
        make_labelled_visitors(3000)
        .iloc[[*range(3000), *[0] * 1500]]
        .reset_index(drop=True)
    )
    visitors["user_pseudo_id"] = visitors.index.astype(str)
    df = from_pandas(spark, visitors)
    actual = to_pandas(
        nearest_neighbours(df, Encoding.fit(df, features), block_size=512)
    )
    actual = actual.sort_values(["user_pseudo_id", "neighbour_rank"])
    distances = pairwise_distances(
        feature_matrix(visitors, visitors, features).to_numpy()
    )
    user_ids = actual.user_pseudo_id.to_numpy(int)
    neighbour_ids = actual.neighbour_user_id.to_numpy(int)

    assert list(actual.neighbour_rank) == [1, 2, 3, 4, 5] * len(visitors)
    assert (user_ids != neighbour_ids).all() and not actual.duplicated(
        ["user_pseudo_id", "neighbour_user_id"]
    ).any()
    assert (np.diff(actual.distance.to_numpy().reshape(-1, 5)) >= 0).all()
    np.testing.assert_allclose(
        actual.distance, distances[user_ids, neighbour_ids], atol=1e-9
    )
    is_true_neighbour = (
        actual.distance <= np.partition(distances, 5)[user_ids, 5] + 1e-9
    )
    assert is_true_neighbour[user_ids < 3000].mean() >= 0.9
    assert is_true_neighbour[user_ids >= 3000].all()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_nearest_neighbours_returns_all_pairs_for_small_inputs(spark, count):
    visitors_df = from_pandas(spark, make_labelled_visitors(3))
    neighbours_df = nearest_neighbours(
        visitors_df.limit(count), Encoding.fit(visitors_df, CONVERSION_FEATURES)
    )
    assert neighbours_df.count() == count * (count - 1)


def test_smote_balances_classes_and_interpolates_between_neighbours(spark):
    visitors = make_labelled_visitors(400).assign(
        conversion=lambda pdf: 1 - pdf.conversion
    )
    df = from_pandas(spark, visitors)
    encoding = Encoding.fit(df, CONVERSION_FEATURES)
    synthetic_df = synthetic_feature_rows(df, encoding, "conversion")
    actual = to_pandas(synthetic_df)
    samples = (
        actual.drop(columns=["feature", "value"])
        .drop_duplicates()
        .sort_values("sample_no")
    )
    points = feature_matrix(visitors, visitors, CONVERSION_FEATURES).set_index(
        visitors.user_pseudo_id
    )
    minority = points[(visitors.conversion == 0).to_numpy()]
    base = minority.loc[samples.base_user_id].to_numpy()
    neighbour = minority.loc[samples.neighbour_user_id].to_numpy()

    assert list(samples.sample_no) == list(
        range(1, len(visitors) - 2 * len(minority) + 1)
    )
    assert set(samples.conversion) == {0}
    assert samples.gap.between(0, 1).all() and 0.4 < samples.gap.mean() < 0.6
    assert samples.base_user_id.nunique() > 0.8 * len(minority)
    values = (
        actual.pivot(index="sample_no", columns="feature", values="value")
        .reindex(columns=points.columns)
        .fillna(0)
    )
    np.testing.assert_allclose(
        values, base + samples.gap.to_numpy()[:, None] * (neighbour - base), atol=1e-9
    )
    kth_distance = pd.Series(
        np.sort(pairwise_distances(minority.to_numpy()))[:, 5], minority.index
    )
    assert (
        np.linalg.norm(neighbour - base, axis=1)
        <= kth_distance[samples.base_user_id] + 1e-9
    ).all()
    assert collect_sorted_rows(
        synthetic_feature_rows(df.repartition(3), encoding, "conversion")
    ) == collect_sorted_rows(synthetic_df)


@pytest.mark.parametrize("labels", [[0, 0, 0, 1], [0, 0, 1, 1], [0, 0, 0, 0]])
def test_smote_returns_no_rows_when_balanced_or_without_minority_neighbours(
    spark, labels
):
    df = from_pandas(spark, make_labelled_visitors(4).assign(conversion=labels))
    assert synthetic_feature_rows(
        df, Encoding.fit(df, CONVERSION_FEATURES), "conversion"
    ).isEmpty()


def test_block_search_does_not_materialise_full_distance_matrix():
    points = np.random.default_rng(5).normal(size=(1000, 4)) * [1, 1, 1, 0]
    category_indices = np.arange(1000)[:, None] % 3 - 1
    block = pa.table(
        {
            "user_pseudo_id": range(1000),
            "values": to_lists(points),
            "indicators": to_lists(category_indices),
        }
    )
    tracemalloc.start()
    actual = neighbours._search_block(block, 5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = np.sort(
        pairwise_distances(np.hstack([points, category_indices == [0, 1]]))
    )[:, 1:6]
    np.testing.assert_allclose(actual["distance"], expected.ravel())
    assert peak_bytes < 4 * 2**20
