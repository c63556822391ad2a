"""End-to-end tests from raw events to model scores and Shapley values, using two-tree ensembles."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from staytrail.models import queries, recipes
from staytrail.models.learners import BoostedTrees
from staytrail.plans import backtest
from staytrail.plans.queries import (
    backtest_saved_model,
    daily_refresh,
    load_then_refresh,
    rank_prospects,
    score_users,
)
from staytrail.sources.folder import read_stored_tables
from staytrail.tables import users
from tests.builders import make_event, to_epoch_micros, write_folder
from tests.checks import auc, collect_sorted_rows, to_pandas


@pytest.fixture(autouse=True)
def two_trees(monkeypatch):
    for name in ("PRODUCTION", "CART_COMPLETION"):
        monkeypatch.setattr(
            recipes,
            name,
            replace(getattr(recipes, name), learner=BoostedTrees(trees=2)),
        )


def test_model_is_trained_if_missing_then_reused(spark, awkward_folder, monkeypatch):
    users_df = read_stored_tables(spark, awkward_folder, "users")["users"]
    assert collect_sorted_rows(
        score_users(spark, awkward_folder), *users_df.columns
    ) == collect_sorted_rows(users_df)
    monkeypatch.setattr(queries, "train_and_publish", pytest.fail)
    metrics = queries.conversion_model_metrics(spark, awkward_folder).first()
    last_point = (
        queries.conversion_model_curves(spark, awkward_folder)
        .orderBy("threshold")
        .first()
    )
    assert (last_point.flagged, last_point.recall, last_point.auc) == pytest.approx(
        (metrics.visitors, 1, metrics.auc)
    )


def test_jobs_in_new_session_load_model_from_given_path(
    spark, awkward_folder, tmp_path, monkeypatch
):
    def index_by_visitor(df):
        return to_pandas(df).set_index("user_pseudo_id")

    expected_scores = index_by_visitor(
        queries.train_conversion_model(spark, awkward_folder, str(tmp_path))
    ).conversion_probability
    monkeypatch.setattr(queries, "train_and_publish", pytest.fail)
    monkeypatch.setattr(queries, "shared_folder", pytest.fail)
    new_session = spark.newSession()
    for job in (load_then_refresh, rank_prospects):
        scores = index_by_visitor(
            job(new_session, awkward_folder, model=str(tmp_path))
        ).conversion_probability
        assert len(scores) > 0 and scores.equals(expected_scores[scores.index])
    shap_by_visitor = index_by_visitor(
        queries.shapley_values(new_session, awkward_folder, str(tmp_path))
    ).groupby("user_pseudo_id")
    log_odds = shap_by_visitor.contribution.sum() + shap_by_visitor.base_value.first()
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), expected_scores[log_odds.index]
    )
    with pytest.raises(ValueError, match="not cart_completion_model"):
        queries.cart_model_metrics(new_session, awkward_folder, str(tmp_path))


def test_backtest_ranks_without_leakage_and_counts_conversions_after_cutoff(
    spark, awkward_folder, tmp_path, monkeypatch
):
    model_path = str(tmp_path / "model")
    actual = (
        to_pandas(backtest_saved_model(spark, awkward_folder, model=model_path))
        .set_index("user_pseudo_id")
        .sort_index()
    )
    events = pd.read_parquet(
        f"{awkward_folder}/web_events.parquet", dtype_backend="pyarrow"
    )
    is_after_cutoff = (events.event_timestamp >= to_epoch_micros("2025-04-01")).fillna(
        False
    )
    assert set(actual.index) == set(events.user_pseudo_id[~is_after_cutoff].dropna())
    converters = events.user_pseudo_id[
        is_after_cutoff & events.event_name.isin(["purchase", "add_to_cart"])
    ].dropna()
    assert (
        actual.converted_later == actual.index.isin(converters)
    ).all() and actual.converted_later.any()
    prospects = actual[actual.conversion == 0].sort_values(
        "conversion_probability", ascending=False, kind="stable"
    )
    assert list(prospects.prospect_rank) == list(range(1, len(prospects) + 1))
    assert list(prospects.converters_reached) == list(
        prospects.converted_later.cumsum()
    )
    assert (
        actual[actual.conversion == 1][["prospect_rank", "converters_reached"]]
        .isna()
        .all(axis=None)
    )

    events[~is_after_cutoff].to_parquet(tmp_path / "web_events.parquet", index=False)
    invariant_cols = (
        "user_pseudo_id",
        "split",
        "conversion_probability",
        "prospect_rank",
    )
    pre_cutoff_results = collect_sorted_rows(
        backtest_saved_model(spark, str(tmp_path)), *invariant_cols
    )
    monkeypatch.setattr(backtest, "train_and_publish", pytest.fail)
    assert (
        collect_sorted_rows(
            backtest_saved_model(spark, awkward_folder, model=model_path),
            *invariant_cols,
        )
        == pre_cutoff_results
    )
    with pytest.raises(ValueError, match="not trained as of"):
        backtest_saved_model(
            spark, awkward_folder, as_of=date(2025, 3, 1), model=model_path
        )


def test_changed_event_log_invalidates_cached_model(spark, tmp_path):
    def get_model_path(events):
        return queries._get_model_store(
            spark, write_folder(tmp_path, {"web_events": events}), recipes.PRODUCTION
        ).root

    assert get_model_path([make_event()]) != get_model_path(
        [make_event(), make_event("another")]
    )


def test_refresh_without_affected_users_needs_no_model_and_writes_nothing(
    spark, tmp_path
):
    assert daily_refresh(
        spark,
        write_folder(tmp_path, {"web_events": [make_event()]}),
        str(tmp_path / "target"),
    ).isEmpty()
    assert not (tmp_path / "target").exists()


def test_cart_model_metrics_and_shapley_values_use_test_split(spark, awkward_folder):
    predictions = to_pandas(
        queries.cart_completion_model(spark, awkward_folder)
    ).set_index("user_pseudo_id")
    holdout = predictions[predictions.split == "test"].sort_index()
    metrics = queries.cart_model_metrics(spark, awkward_folder).first()
    assert metrics.auc == pytest.approx(
        auc(holdout.purchase, holdout.purchase_probability)
    )
    shap_by_visitor = to_pandas(
        queries.cart_shapley_values(spark, awkward_folder)
    ).groupby("user_pseudo_id")
    log_odds = shap_by_visitor.contribution.sum() + shap_by_visitor.base_value.first()
    assert list(log_odds.index) == list(holdout.index)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-log_odds)), holdout.purchase_probability
    )


def test_loading_scores_for_multiple_models_labels_visitors_once(
    spark, awkward_folder, tmp_path, monkeypatch
):
    calls = []
    original_label_visitors = queries.label_visitors
    monkeypatch.setattr(
        queries,
        "label_visitors",
        lambda events: calls.append(events) or original_label_visitors(events),
    )
    configs = [
        replace(recipes.PRODUCTION, name=name, oversample=False)
        for name in ("one", "other")
    ]
    for _ in range(2):
        scores_df = queries._load_model_scores(
            spark, awkward_folder, configs, str(tmp_path)
        )
        assert collect_sorted_rows(scores_df.select("model_name").distinct()) == [
            ("one",),
            ("other",),
        ]
    assert len(calls) == 1


def test_prospect_ranking_and_training_share_one_event_aggregation(
    spark, awkward_folder, tmp_path, monkeypatch
):
    calls = []
    original_tally_events = users.tally_events
    monkeypatch.setattr(
        users,
        "tally_events",
        lambda *args: calls.append(args) or original_tally_events(*args),
    )
    ranked = collect_sorted_rows(
        rank_prospects(spark, awkward_folder, model=str(tmp_path / "new"))
    )
    assert len(calls) == 1
    queries.train_conversion_model(spark, awkward_folder, str(tmp_path / "saved"))
    assert ranked == collect_sorted_rows(
        rank_prospects(spark, awkward_folder, model=str(tmp_path / "saved"))
    )
