from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from staytrail.crosscheck import build_statement
from staytrail.plans import intake, queries
from staytrail.sources.folder import SchemaMismatchError
from tests.builders import make_arrow_table, make_event, make_events_df, items, room
from tests.checks import assert_same_table, collect_sorted_rows, run_sql


def test_ingestion_rejects_missing_or_mistyped_columns(spark, tmp_path):
    table = make_arrow_table([make_event()]).drop_columns(["geo", "event_timestamp"])
    pq.write_table(
        table.append_column("event_timestamp", pa.array(["noon"])),
        tmp_path / "web_events.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="geo should be string but is missing; event_timestamp should be bigint",
    ):
        queries.land_event_log(spark, str(tmp_path))


def test_invalid_events_are_quarantined_with_all_failed_rules(spark, store):
    valid_events = [
        make_event(),
        make_event(name="add_to_cart", items=items(room("someday", value="free"))),
    ]
    invalid_event = make_event(
        None, "purchase", geo="{", items=items(room("10/03/2025", value="120,5"))
    )
    validated = intake.validate_and_quarantine_events(
        store, make_events_df(spark, [*valid_events, invalid_event])
    )
    assert collect_sorted_rows(
        intake.read_accepted_events(validated)
    ) == collect_sorted_rows(make_events_df(spark, valid_events))
    failed_rules = ["missing_user", "bad_geo", "bad_value", "bad_stay_date"]
    assert [
        row.asDict() for row in intake.read_quarantined_events(validated).collect()
    ] == [{**invalid_event, "failed_rules": failed_rules}]


def test_strict_validation_tolerates_only_missing_user_ids(spark, store):
    intake.validate_and_quarantine_events(
        store, make_events_df(spark, [make_event(None)]), strict=True
    )
    with pytest.raises(intake.EventValidationError, match="bad_event_date"):
        intake.validate_and_quarantine_events(
            store,
            make_events_df(spark, [make_event(event_date="20250230")]),
            strict=True,
        )
    assert store.current().version == 1


def test_published_exploration_reports_match_reference_sql(spark, store, sample_folder):
    row_counts = dict(
        queries.exploration_report(spark, sample_folder, store.root).collect()
    )
    assert len(row_counts) == 14
    for name, report_df in store.current().read_all().items():
        expected = run_sql(build_statement(name), sample_folder)
        assert row_counts[name] == expected.num_rows
        assert_same_table(report_df.toArrow(), expected)
