import pytest

from staytrail.llm.families import with_family_weights
from staytrail.operators.summaries import create_small_df
from tests.checks import to_pandas
from tests.llm.plain import replace_random_words, generate_text


def collect_family_weights(spark, rows):
    return to_pandas(
        with_family_weights(
            create_small_df(spark, rows, "text string, label int"), "label"
        )
    )


def test_family_weights_sum_to_about_one_and_all_rows_are_preserved(
    spark, many_partitions
):
    base = generate_text(200, "family")
    footer = generate_text(30, "footer")
    rows = [
        *[(f"{generate_text(150, i)} {footer}", 0) for i in range(50)],
        *[(base, 1)] * 200,
        *[(replace_random_words(base, 1, i), 2) for i in range(200)],
        *[(None, None), ("", None)],
    ]
    by_label = collect_family_weights(spark, rows).fillna({"label": 3}).groupby("label")
    assert list(by_label.size()) == [50, 200, 200, 2]
    unique_weight, exact_dup_weight, near_dup_weight, empty_weight = (
        by_label.weight.sum()
    )
    assert [unique_weight, exact_dup_weight, empty_weight] == pytest.approx(
        [50, 1, 1]
    ) and 1 <= near_dup_weight < 1.3
    assert list(by_label.representative.sum()) == [50, 200, 1, 2]


def test_empty_input_returns_no_rows(spark):
    assert collect_family_weights(spark, []).empty
