import json

import pytest

from staytrail import cli
from staytrail.sources.store import TableStore
from staytrail.streaming.bookings import DAILY_FUNNEL
from tests.builders import make_event, make_events_df, write_folder
from tests.checks import collect_sorted_rows

EVENTS = [
    make_event("buyer", "purchase", "2025-03-01 10:00"),
    make_event("browser", at="2025-03-02 10:00"),
]


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def source(tmp_path):
    return write_folder(tmp_path, {"web_events": EVENTS})


def test_list_prints_queries_with_descriptions(run, capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"build_users", "daily_refresh", "roc_curve", "segment_users"} <= set(
        descriptions
    )
    assert "None" not in descriptions.values()


def test_training_publishes_reports(spark, run, awkward_folder, store):
    run(
        "train",
        "--source",
        awkward_folder,
        "--target",
        store.root,
        "--recipe",
        "logistic_reduced_model",
    )
    assert (
        TableStore(spark, store.root).read("metrics").first().model_name
        == "logistic_reduced_model"
    )


def test_stream_processes_inbox_files(spark, run, source, store, tmp_path):
    make_events_df(spark, EVENTS).write.parquet(str(tmp_path / "inbox"))
    run(
        "stream",
        "daily-funnel",
        "--source",
        source,
        "--inbox",
        tmp_path / "inbox",
        "--target",
        store.root,
    )
    assert collect_sorted_rows(
        DAILY_FUNNEL.read(store.current()), "page_views", "purchases"
    ) == [(0, 1), (1, 0)]
