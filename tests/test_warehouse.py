from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col

from staytrail.plans import queries, scoring, warehouse
from staytrail.schemas import STORED_TABLES
from staytrail.sources.store import TableStore
from staytrail.tables.users import user_table
from tests.builders import make_lookup_table, make_event, make_events_df, record, search
from tests.checks import collect_sorted_rows

APRIL_28 = date(2025, 4, 28)
APRIL_29 = date(2025, 4, 29)
APRIL_30 = date(2025, 4, 30)
MAY_1 = date(2025, 5, 1)


@pytest.fixture
def log(spark):
    rows = [
        *[make_event("buyer", "purchase", "2025-04-20 10:00")] * 2,
        make_event("buyer", "purchase", "2025-04-30 10:00"),
        search("idle", at="2025-04-21 10:00"),
        make_event("idle", "page_view", "2025-04-30 10:00"),
        make_event("new", "page_view", None),
        make_event(
            "new",
            "add_to_cart",
            "2025-04-29 10:00",
            device=record("watch", "Never seen"),
        ),
        make_event("browser", "page_view", "2025-04-30 10:00"),
        make_event(None, "purchase", "2025-04-28 10:00"),
    ]
    return make_events_df(spark, rows)


@pytest.fixture
def hosts(spark):
    return make_lookup_table(spark, {})


def collect_snapshot_tables(snapshot):
    return {name: collect_sorted_rows(df) for name, df in snapshot.read_all().items()}


def test_refresh_replaces_affected_visitors_and_is_idempotent(store, log, hosts, model):
    warehouse.initial_load(store, log, hosts, as_of=APRIL_28)
    snapshot = warehouse.refresh(store, log, hosts, MAY_1, lambda: model)
    overview_df = warehouse.scored_overview(snapshot.read_all())
    assert collect_sorted_rows(
        overview_df,
        "user_pseudo_id",
        "num_views",
        "purchase_rows",
        "booking_total",
        "built_as_of",
    ) == [
        ("buyer", 0, 3, 900.0, MAY_1),
        ("idle", 0, 0, 0.0, APRIL_28),
    ]
    assert overview_df.filter(col("conversion_probability").between(0, 1)).count() == 2
    assert "conversion_probability" not in snapshot.read("users").columns
    assert collect_snapshot_tables(
        warehouse.refresh(store, log, hosts, MAY_1, lambda: model)
    ) == collect_snapshot_tables(snapshot)


def test_refresh_skips_write_and_model_load_when_no_visitors_are_affected(
    store, log, hosts
):
    snapshot = warehouse.load_then_refresh(store, log, hosts, APRIL_29, pytest.fail)
    assert (snapshot.version, set(snapshot.tables)) == (1, set(STORED_TABLES))
    assert (
        collect_sorted_rows(
            warehouse.scored_overview(snapshot.read_all()), "conversion_probability"
        )
        == [(None,)] * 3
    )


def test_load_then_refresh_runs_initial_load_only_once(store, log, hosts):
    first_snapshot = warehouse.load_then_refresh(store, log, hosts, MAY_1)
    second_snapshot = warehouse.load_then_refresh(store, log, hosts, MAY_1)
    assert (first_snapshot.version, second_snapshot.version) == (2, 3)
    assert {
        name: df.schema for name, df in second_snapshot.read_all().items()
    } == STORED_TABLES
    assert collect_snapshot_tables(second_snapshot) == collect_snapshot_tables(
        warehouse.initial_load(store, log, hosts)
    )


def test_interrupted_catch_up_resumes_from_last_snapshot(
    spark, store, log, hosts, tmp_path, monkeypatch
):
    reference_store = TableStore(spark, str(tmp_path / "unbroken"))
    for target_store in (store, reference_store):
        initial_snapshot = warehouse.initial_load(
            target_store, log, hosts, as_of=APRIL_28
        )
    original_write_folder = store.write_folder

    def fail_on_carts(folder, *args):
        if folder.startswith("carts"):
            raise OSError("disk full")
        original_write_folder(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(store, "write_folder", fail_on_carts)
        warehouse.catch_up(store, log, hosts, MAY_1)
    assert collect_snapshot_tables(store.current()) == collect_snapshot_tables(
        initial_snapshot
    )

    resumed_snapshot = warehouse.catch_up(store, log, hosts, MAY_1)
    build_dates = collect_sorted_rows(
        resumed_snapshot.read("users"), "user_pseudo_id", "built_as_of"
    )
    assert build_dates == [("buyer", MAY_1), ("idle", APRIL_28), ("new", APRIL_30)]
    assert collect_snapshot_tables(resumed_snapshot) == collect_snapshot_tables(
        warehouse.catch_up(reference_store, log, hosts, MAY_1)
    )
    assert (
        warehouse.catch_up(store, log, hosts, MAY_1).version == resumed_snapshot.version
    )


def test_refresh_warns_when_days_are_skipped(store, log, hosts, caplog):
    warehouse.initial_load(store, log, hosts, as_of=date(2025, 4, 22))
    warehouse.load_then_refresh(store, log, hosts, APRIL_28)
    assert "as of 2025-04-22" in caplog.text


def test_catch_up_raises_without_start_date(store, log, hosts):
    with pytest.raises(LookupError):
        warehouse.catch_up(store, log, hosts, MAY_1)


def test_prospects_are_unconverted_visitors_ranked_by_probability_then_id(spark, model):
    view_counts = {"b": 1, "a": 1, "busy": 30}
    event_rows = [
        make_event(user_id)
        for user_id, count in view_counts.items()
        for _ in range(count)
    ] + [make_event("buyer", "add_to_cart")]
    prospects_df = scoring.ranked_prospects(
        model, user_table(make_events_df(spark, event_rows))
    )
    ranked_rows = collect_sorted_rows(
        prospects_df, "prospect_rank", "user_pseudo_id", "conversion_prediction"
    )
    assert ranked_rows == [(1, "busy", 1), (2, "a", 0), (3, "b", 0)]


def test_replacing_users_drops_stale_predictions(store, log, hosts, model):
    for replace_users in (
        warehouse.initial_load,
        partial(warehouse.refresh, as_of=APRIL_30),
    ):
        assert scoring.PREDICTIONS in warehouse.load_then_refresh(
            store, log, hosts, MAY_1, lambda: model
        )
        replace_users(store, log, hosts)
        assert set(store.current().tables) == set(STORED_TABLES)
