"""Test that each streaming job matches its batch equivalent despite late events and a replayed micro-batch."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staytrail.plans.scoring import predict
from staytrail.reports.funnel import funnel_by_day
from staytrail.reports.seasonality import unmet_demand
from staytrail.sources.folder import stream_events
from staytrail.streaming import bookings, visitors
from staytrail.tables.bookings import booking_facts, union_facts
from staytrail.tables.hotels import resolve_hotel_aliases
from staytrail.tables.users import user_table
from tests.builders import (
    make_arrow_table,
    make_edge_case_events,
    make_lookup_table,
    make_event,
    make_events_df,
    search,
)
from tests.checks import sum_plan_metric, collect_sorted_rows

EVENTS = [
    *make_edge_case_events(),
    *[search(hotel=hotel, event_date="20250311") for hotel in ["Old", "New", None] * 4],
]


@pytest.fixture
def log(spark):
    return make_events_df(spark, EVENTS)


@pytest.fixture
def run(spark, store, tmp_path, monkeypatch):
    """Return a runner that streams the events in three micro-batches. The second fails after publishing, so Spark replays it."""
    monkeypatch.setattr("staytrail.sources.store.MERGE_EVERY", 3)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shuffled_events = random.Random(5).sample(EVENTS, len(EVENTS))
    for batch_index in range(3):
        pq.write_table(
            make_arrow_table(shuffled_events[batch_index::3]),
            input_dir / f"{batch_index}.parquet",
        )
    original_create = store.files.create

    def create_then_fail(path, text):
        original_create(path, text)
        if int(Path(path).stem) == 2:
            raise OSError("connection lost")

    def run_with_restart(start_query):
        with pytest.raises(StreamingQueryException, match="connection lost"):
            start_query(
                stream_events(spark, str(input_dir), files_per_batch=1), store
            ).awaitTermination()
        start_query(
            stream_events(spark, str(input_dir), files_per_batch=1), store
        ).awaitTermination()
        assert store.current().version == 3
        return store.current()

    monkeypatch.setattr(store.files, "create", create_then_fail)
    return run_with_restart


def test_booking_facts_match_batch(spark, run, log):
    hosts_df = make_lookup_table(spark, {"harbour.example": "Harbour"})
    snapshot = run(partial(bookings.append_booking_facts, hosts=hosts_df))
    assert collect_sorted_rows(union_facts(snapshot.read_all())) == collect_sorted_rows(
        booking_facts(log, hosts_df)
    )


def test_daily_funnel_matches_batch(run, log):
    assert collect_sorted_rows(
        bookings.DAILY_FUNNEL.read(run(bookings.update_daily_funnel))
    ) == collect_sorted_rows(funnel_by_day(log))


def test_unmet_demand_matches_batch_with_too_many_aliases_to_inline(
    spark, run, log, many_partitions
):
    hosts_df = make_lookup_table(spark, {})
    aliases_df = make_lookup_table(
        spark, {"Old": "New", **{f"Spelling {i}": "New" for i in range(500)}}
    )
    snapshot = run(
        partial(bookings.update_unmet_demand, hosts=hosts_df, aliases=aliases_df)
    )
    expected_df = unmet_demand(
        resolve_hotel_aliases(booking_facts(log, hosts_df), aliases_df)
    ).filter("failed_searches > 0")
    actual_df = bookings.UNMET_DEMAND.read(snapshot)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df, "hotel_name", "stay_day", "failed_searches"
    )


def test_users_match_batch(run, log):
    snapshot = run(visitors.update_users)
    assert collect_sorted_rows(
        visitors.LIVE_USERS.read(snapshot)
    ) == collect_sorted_rows(user_table(log))
    assert [len(snapshot.folders(name)) for name in snapshot.tables] == [1, 1]


def test_scores_match_batch(run, log, model):
    scores_df = visitors.LIVE_PREDICTIONS.read(
        run(partial(visitors.update_scores, model=model))
    )
    columns = ("user_pseudo_id", "conversion_prediction", "conversion_probability")
    assert collect_sorted_rows(scores_df, *columns) == collect_sorted_rows(
        predict(model, user_table(log)), *columns
    )
    assert collect_sorted_rows(
        scores_df, "user_pseudo_id", "events_seen"
    ) == collect_sorted_rows(log.groupBy("user_pseudo_id").count().dropna())


@pytest.mark.parametrize(
    "start", [visitors.update_users, visitors.append_touched_users]
)
def test_small_batch_avoids_full_table_scan(
    spark, store, tmp_path, monkeypatch, many_partitions, start
):
    scan_fractions = []
    original_part_for = visitors._part_for

    def record_scan_fraction(stored_df, batch_df, column):
        pruned_df = original_part_for(stored_df, batch_df, column)
        pruned_df.collect()
        scan_fractions.append(
            sum_plan_metric(pruned_df, "Scan", "numOutputRows") / stored_df.count()
        )
        return pruned_df

    monkeypatch.setattr(visitors, "_part_for", record_scan_fraction)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    initial_events = [
        make_event(f"visitor {i}", "refund", f"2025-03-{1 + i % 28:02d} 10:00")
        for i in range(1400)
    ]
    for name, events in (("many", initial_events), ("one", initial_events[:1])):
        pq.write_table(make_arrow_table(events), input_dir / f"{name}.parquet")
        query = start(stream_events(spark, str(input_dir)), store)
        query.awaitTermination()
    assert 0 < scan_fractions[-1] < 0.3
    assert not query.lastProgress["stateOperators"]
