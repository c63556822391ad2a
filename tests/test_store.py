import pytest
from pyspark.sql.functions import col

from staytrail.operators.summaries import create_small_df
from staytrail.sources.store import ConcurrentPublishError
from tests.checks import collect_sorted_rows


def test_publish_replaces_only_given_tables(spark, store):
    first_snapshot = store.publish({"a": spark.range(2), "b": spark.range(3)})
    store.publish({"a": store.read("a").withColumn("id", col("id") + 10)})
    assert collect_sorted_rows(store.read("a")) == [(10,), (11,)]
    assert store.read("b").count() == 3
    assert collect_sorted_rows(first_snapshot.read("a")) == [(0,), (1,)]


def test_failed_publish_leaves_current_snapshot_unchanged(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(OSError, match="disk full"), store.publication() as txn:
        txn.replace("a", spark.range(5))
        assert (txn.read("a").count(), store.read("a").count()) == (5, 1)
        raise OSError("disk full")
    assert store.current().version == 1
    assert store.read("a").count() == 1
    assert store.publish({"a": spark.range(7)}).read("a").count() == 7


def test_stale_transaction_is_rejected_after_concurrent_publish(spark, store):
    with pytest.raises(ConcurrentPublishError), store.publication() as stale_txn:
        stale_txn.replace("a", spark.range(5))
        store.publish({"a": spark.range(2)})
    assert store.read("a").count() == 2


def test_current_returns_latest_version(store):
    for version in range(1, 21):
        with store.publication() as txn:
            txn.labels["note"] = version
        assert (store.current().version, store.current().labels) == (
            version,
            {"note": version},
        )


def test_replace_partitions_overwrites_only_written_partitions(spark, store):
    for rows in ([(1, "x"), (2, "01")], [(3, "01"), (4, "a/b")], []):
        with store.publication() as txn:
            txn.replace_partitions(
                "a", create_small_df(spark, rows, "n int, part string"), "part"
            )
    assert collect_sorted_rows(store.read("a")) == [(1, "x"), (3, "01"), (4, "a/b")]


def test_appended_folders_are_compacted_in_tiers(spark, store, monkeypatch):
    monkeypatch.setattr("staytrail.sources.store.MERGE_EVERY", 2)
    folder_counts = []
    for i in range(8):
        with store.publication() as txn:
            txn.append("a", spark.range(i, i + 1, numPartitions=1))
        folder_counts.append(len(txn.folders("a")))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1]
    assert collect_sorted_rows(store.read("a")) == [(i,) for i in range(8)]


def test_unused_folders_excludes_retained_and_in_progress_data(spark, store):
    assert store.unused_folders() == []
    first_snapshot = store.publish(
        {"replaced": spark.range(1), "carried": spark.range(1)}
    )
    store.publish({"replaced": spark.range(2)})
    with store.publication() as open_txn:
        open_txn.replace("replaced", spark.range(3))
        assert store.unused_folders(keep_versions=2) == []
        for keep_versions in (0, 1):
            assert store.unused_folders(keep_versions) == [
                f"{store.root}/replaced/{first_snapshot.folders('replaced')[0]}"
            ]


def test_reading_unpublished_table_raises(store):
    with pytest.raises(LookupError, match="users"):
        store.read("users")
