import numpy as np
import pandas as pd
import pytest

from staytrail.evaluation import classes, curves
from staytrail.operators.summaries import create_small_df
from tests.builders import from_pandas
from tests.checks import auc, physical_plan, collect_sorted_rows, to_pandas


@pytest.fixture
def four_scores(spark):
    rows = [
        ("m", 0, 0.1),
        ("m", 0, 0.4),
        ("m", 1, 0.35),
        ("m", 1, 0.8),
        ("m", 1, float("nan")),
    ]
    return create_small_df(
        spark, rows, "model_name string, conversion int, score double"
    )


def test_metrics_match_hand_computed_values(four_scores):
    assert curves.ranking_metrics(four_scores).first()[1:] == pytest.approx(
        (4, 2, 0.75, 5 / 6)
    )
    assert classes.agreement_metrics(four_scores).first()[1:] == pytest.approx(
        (4, 0.75, 3**-0.5, 0.5)
    )
    assert classes.probability_metrics(
        four_scores
    ).first().brier_score == pytest.approx(0.158125)
    assert classes.positive_class_metrics(four_scores).first()[1:] == pytest.approx(
        (1, 0, 1, 2, 0.75, 1, 0.5, 2 / 3)
    )


def test_roc_curve_is_correct_across_many_partitions(four_scores, many_partitions):
    assert collect_sorted_rows(
        curves.roc_curve(four_scores), "threshold", "tpr", "fpr", "auc"
    ) == [
        (0.1, 1.0, 1.0, 0.75),
        (0.35, 1.0, 0.5, 0.75),
        (0.4, 0.5, 0.5, 0.75),
        (0.8, 0.5, 0.0, 0.75),
    ]


def test_agreement_metrics_do_not_overflow_for_billions_of_rows(
    four_scores, monkeypatch
):
    counts_df = classes._cell_counts(four_scores)
    scaled_df = counts_df.withColumns(
        {name: counts_df[name] * 10**10 for name in counts_df.columns[1:]}
    )
    monkeypatch.setattr(classes, "_cell_counts", lambda _: scaled_df)
    assert classes.agreement_metrics(four_scores).first()[1:] == pytest.approx(
        (4e10, 0.75, 3**-0.5, 0.5)
    )


def test_approximate_ranking_metrics_are_accurate_across_score_distributions(spark):
    rng = np.random.default_rng(3)
    uniform_scores = rng.random(6000)
    labels = (rng.random(6000) < uniform_scores**3).astype("int32")
    distributions = {
        "spread": uniform_scores,
        "tied": uniform_scores.round(1),
        "near zero": uniform_scores * 1e-9,
        "narrow": 0.3 + uniform_scores * 1e-9,
    }
    scores_pdf = pd.DataFrame({"conversion": labels, **distributions}).melt(
        "conversion", var_name="model_name", value_name="score"
    )
    scores_df = from_pandas(spark, scores_pdf)

    exact = (
        to_pandas(curves.ranking_metrics(scores_df))
        .set_index("model_name")
        .sort_index()
    )
    approximate = (
        to_pandas(curves.approximate_ranking_metrics(scores_df))
        .set_index("model_name")
        .sort_index()
    )
    assert exact.auc.to_dict() == pytest.approx(
        {name: auc(labels, scores) for name, scores in distributions.items()}
    )
    pd.testing.assert_frame_equal(approximate, exact, rtol=0, atol=0.004)
    assert "Union" not in physical_plan(
        curves.approximate_ranking_metrics(scores_df.filter("model_name <> 'narrow'"))
    )
