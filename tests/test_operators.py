import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    desc_nulls_last,
    lit,
    sha1,
    spark_partition_id,
    when,
)

from staytrail.operators.categories import bucket_rare_categories
from staytrail.operators.concurrency import run_concurrently
from staytrail.operators.intervals import count_covered_days
from staytrail.operators.joins import LookupTable, KeyedTable
from staytrail.operators.lineage import shared_folder, with_columns_once
from staytrail.operators.ordering import with_row_number, with_running_totals
from staytrail.operators.quantiles import (
    approximate_quartiles,
    compute_distribution_stats,
)
from staytrail.operators.sieve import BloomFilter
from staytrail.operators.summaries import create_small_df
from tests.checks import physical_plan, sum_plan_metric, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 6,000 skewed rows: a third share one hot key and a third have a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    return spark.range(6000, numPartitions=14).select("id", key.alias("key"))


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_keyed_joins_match_native_joins(spark, skewed, broadcast_bytes):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("4", 2), ("absent", 3)], "key string, extra int"
    )
    keyed_table = KeyedTable(lookup_df, ["key"], broadcast_bytes)
    assert ("_salt" in physical_plan(keyed_table.attach(skewed))) == (
        broadcast_bytes == 0
    )
    assert collect_sorted_rows(keyed_table.attach(skewed)) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left"), "id", "key", "extra"
    )
    assert collect_sorted_rows(keyed_table.keep(skewed)) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left_semi"), "id", "key"
    )
    assert collect_sorted_rows(keyed_table.remove(skewed)) == collect_sorted_rows(
        skewed.join(lookup_df, "key", "left_anti"), "id", "key"
    )
    assert keyed_table.attach(skewed.filter("id < 0")).isEmpty()


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, many_partitions
):
    lookup_df = skewed.select("key").distinct().withColumn("extra", lit(1))
    joined_df = (
        KeyedTable(lookup_df, ["key"])
        .attach(skewed)
        .withColumn("task", spark_partition_id())
    )
    assert "Broadcast" not in physical_plan(joined_df)
    assert max_partition_fraction(joined_df.checkpoint().filter("key = 'hot'")) < 0.5
    assert max_partition_fraction(joined_df.checkpoint().filter("key IS NULL")) < 0.5


def test_nested_values_count_towards_broadcast_limit(spark, skewed):
    lookup_df = spark.range(1).select(
        lit("hot").alias("key"), create_map(lit(1), array(lit("x" * 5000)))
    )
    assert "_salt" in physical_plan(
        KeyedTable(lookup_df.toDF("key", "nested"), ["key"], 4000).attach(skewed)
    )


@pytest.mark.parametrize("inline_entries", [0, 10])
def test_lookup_table_matches_keys_exactly(spark, inline_entries):
    lookup_df = create_small_df(
        spark, [("a", "é"), ("", "empty"), ('"', "quote")], "x string, y string"
    )
    lookup = LookupTable(lookup_df, inline_entries)
    expected = {"a": "é", "A": None, "a ": None, "": "empty", '"': "quote", None: None}
    df = create_small_df(spark, [(key,) for key in expected], "term string")
    assert dict(lookup.translate(df, col("term"), "meaning").collect()) == expected


def test_row_numbers_follow_sort_order_and_duplicates_span_partitions(
    skewed, many_partitions
):
    numbered_df = with_row_number(
        skewed.select("key"), [desc_nulls_last("key")], "number"
    )
    keys = (
        sorted((row.key for row in skewed.collect() if row.key), reverse=True)
        + [None] * 2000
    )
    assert sorted((row.number, row.key) for row in numbered_df.collect()) == list(
        enumerate(keys, start=1)
    )
    assert (
        max_partition_fraction(numbered_df.withColumn("task", spark_partition_id()))
        < 0.25
    )


def test_running_totals_continue_across_range_partitions(spark, many_partitions):
    amounts = {"large": [i % 7 for i in range(500)], "single": [3], "small": [1, 0, 5]}
    rows = [
        (group, step, amount)
        for group in amounts
        for step, amount in enumerate(amounts[group])
    ]
    df = create_small_df(spark, rows, "group string, step int, amount bigint")
    actual = (
        with_running_totals(df, ["group"], col("step"), ["amount"])
        .orderBy("group", "step")
        .collect()
    )
    expected = [
        (running_total, sum(values))
        for values in amounts.values()
        for running_total in accumulate(values)
    ]
    assert [(row.running_amount, row.total_amount) for row in actual] == expected


def test_distribution_stats_match_numpy(spark, many_partitions):
    rng = np.random.default_rng(1)
    groups = {
        "ties": rng.geometric(0.4, 402).astype(float),
        "tails": rng.standard_cauchy(301),
        "single": np.array([5.0]),
        "by hand": np.array([1.0, 2, 3, 4, 100]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    actual = compute_distribution_stats(
        create_small_df(spark, rows, "name string, value double"), ["name"]
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.name]
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        assert (row.q1, row.median, row.q3, row.mean) == pytest.approx(
            (q1, median, q3, values.mean())
        )
        assert (row.minimum, row.maximum, row.size) == (
            values.min(),
            values.max(),
            len(values),
        )
        assert (row.lower_whisker, row.upper_whisker) == (inliers.min(), inliers.max())
        assert row.outliers == len(values) - len(inliers)
        assert row.std == (
            pytest.approx(values.std(ddof=1)) if len(values) > 1 else None
        )


def test_approximate_quartiles_are_within_rank_error_bound(spark):
    df = spark.range(100_000, numPartitions=5).select(
        lit("all").alias("name"), col("id").alias("value")
    )
    row = approximate_quartiles(df, ["name"]).first()
    assert (row.size, row.minimum, row.maximum) == (100_000, 0, 99_999)
    assert (row.q1, row.median, row.q3) == pytest.approx(
        (25_000, 50_000, 75_000), abs=101
    )


def test_covered_day_counts_match_brute_force(spark):
    rng = random.Random(2)

    def random_date():
        return (
            None
            if rng.random() < 0.1
            else date(2024, 12, 20) + timedelta(rng.randrange(25))
        )

    rows = [
        (rng.choice("abcdefgh"), random_date(), random_date(), random_date())
        for _ in range(120)
    ]
    expected = Counter(
        (group, start_date + timedelta(offset))
        for group, start_date, end_date, excluded_date in rows
        if start_date and end_date
        for offset in range((end_date - start_date).days + 1)
        if start_date + timedelta(offset) != excluded_date
    )
    df = create_small_df(spark, rows, "group string, first date, last date, skip date")
    actual_df = count_covered_days(
        df, ["group"], col("first"), col("last"), col("skip")
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_rare_and_null_categories_are_bucketed_as_other(spark):
    counts_df = create_small_df(
        spark, [("a", 2), ("c", 1), ("b", 1), (None, 9)], "value string, n int"
    )
    bucketed_df = counts_df.select(
        "value", bucket_rare_categories(counts_df, "value", "n", keep=2)
    )
    assert dict(bucketed_df.collect()) == {
        "a": "a",
        "b": "b",
        "c": "Other",
        None: "Other",
    }


def test_filter_does_not_recompute_expensive_column(spark):
    df = with_columns_once(spark.range(3), digest=sha1(col("id").cast("string")))
    assert physical_plan(df.filter("digest > 'a' OR digest < '5'")).count("sha1") == 1


def test_shared_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)


@pytest.mark.parametrize(
    ("master", "configured", "warehouse", "expected"),
    [
        ("yarn", "hdfs:///shared", "file:/warehouse", "hdfs:///shared"),
        ("yarn", None, "hdfs:///warehouse", "hdfs:///warehouse/_checkpoints"),
        ("local[2]", None, "file:/warehouse", "file:/warehouse/_checkpoints"),
        ("yarn", None, "file:/warehouse", None),
    ],
)
def test_shared_checkpoint_dir_is_required_outside_local_mode(
    master, configured, warehouse, expected
):
    conf = {"spark.checkpoint.dir": configured, "spark.sql.warehouse.dir": warehouse}
    session = Mock(**{"sparkContext.master": master, "conf": conf})
    session.sparkContext.getCheckpointDir.return_value = None
    if expected is None:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(session)
    else:
        shared_folder(session)
        assert session.sparkContext.setCheckpointDir.call_args.args == (expected,)


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    keys_df = spark.range(0, 20_000, 10)
    df = spark.range(20_000)
    assert 2000 <= BloomFilter(keys_df, ["id"]).passing(df).count() < 2010
    saturated_filter = BloomFilter(keys_df, ["id"], cell_bits=7)
    assert saturated_filter.passing(keys_df).count() == 2000
    assert (
        saturated_filter.passing(df).count() + saturated_filter.failing(df).count()
        == 20_000
    )


def test_non_broadcast_join_prefilters_rows_before_shuffle(spark, many_partitions):
    df = spark.range(100_000).select((col("id") % 1000).alias("key"), "id")
    matched_df = KeyedTable(spark.range(5).toDF("key"), ["key"]).keep(df)
    assert len(matched_df.collect()) == 500
    assert 500 <= sum_plan_metric(matched_df, "Exchange", "shuffleRecordsWritten") < 600


def test_non_broadcast_join_matches_keys_of_different_types(spark, many_partitions):
    keyed_table = KeyedTable(spark.range(5).select(col("id").cast("int")), ["id"])
    assert (
        keyed_table.keep(spark.range(9)).count(),
        keyed_table.remove(spark.range(9)).count(),
    ) == (5, 4)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])


def test_full_bloom_filter_broadcast_is_under_20_mb(spark):
    filtered_df = BloomFilter(spark.range(3_000_000), ["id"]).passing(spark.range(10))
    assert len(filtered_df.collect()) == 10
    assert sum_plan_metric(filtered_df, "BroadcastExchange", "dataSize") < 20e6
