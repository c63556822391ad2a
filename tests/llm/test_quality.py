import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from staytrail.llm.hashing import GOLDEN_GAMMA
from staytrail.llm.quality import linear, ngrams, rules, unlabelled
from staytrail.llm.quality.linear import LinearModel, sigmoid
from staytrail.llm.sampling import (
    SampleSize,
    bottom_k_sample,
    collect_sample_measurements,
)
from staytrail.operators.summaries import create_small_df
from tests.checks import collect_sorted_rows, to_pandas
from tests.llm import plain

TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "é",
    "😀",
    "#",
    "|",
    "\n",
    "a\n",
    "\r",
    "\x0b",
    "\x1c",
    "\xa0",
]


def corrupt_text(text, kind):
    """Turn text into a low-quality test sample: a navigation menu, all caps or symbol noise."""
    words = text.split()
    return ["| ".join(words), "!! ".join(words).upper(), "### ".join(words)][kind % 3]


def make_mixed_quality_docs(spark, seeds):
    """Build one labelled document per seed, corrupting those whose seed is a multiple of four."""
    rows = [
        (plain.generate_text(60 + seed % 90, seed), int(seed % 4 > 0), seed)
        for seed in seeds
    ]
    labelled_texts = [
        (text if is_good else corrupt_text(text, seed), is_good)
        for text, is_good, seed in rows
    ]
    return create_small_df(spark, labelled_texts, "text string, label int")


@pytest.fixture(scope="module")
def fitted(spark):
    return rules.fit_quality_model(make_mixed_quality_docs(spark, range(400)))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40))
def test_text_counts_match_reference(fragments):
    assert rules.text_counts("".join(fragments).encode()) == plain.text_counts(
        "".join(fragments)
    )


def test_model_rejects_unseen_low_quality_text_that_passes_heuristics(spark, fitted):
    evaluated = to_pandas(
        rules.evaluate_quality(
            make_mixed_quality_docs(spark, range(1000, 1200)), fitted
        )
    )
    assert not evaluated.base_failed.any()
    assert (evaluated.kept == (evaluated.label == 1)).all()
    assert evaluated.probability.mean() == pytest.approx(0.75, abs=0.03)


def test_heuristic_threshold_boundaries(documents):
    words = [f"w{i}" for i in range(100)]
    word_lists = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:26],
    ]
    evaluated_df = rules.evaluate_quality(
        documents(map(" ".join, word_lists)), LinearModel.constant(0.5)
    )
    expected = [
        (0, 0, True, False),
        (1, 0, False, True),
        (2, 50, False, True),
        (3, 52, True, False),
    ]
    assert (
        collect_sorted_rows(
            evaluated_df, "doc_id", "n_repeat_words", "base_failed", "kept"
        )
        == expected
    )


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    good_margins = rng.normal(1.5, 1, 20_000)
    bad_margins = rng.normal(-1.5, 1, 20_000)
    assert rules.platt_scaling(
        good_margins, bad_margins, good_share=0.9
    ) == pytest.approx((3, np.log(9)), abs=0.1)


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(documents):
    def collect_sample(docs, size):
        return collect_sample_measurements(
            docs, size, lambda text: (len(text),), "bytes long"
        )

    texts = [plain.generate_text(20, seed) for seed in range(500)]
    sample, row_count = collect_sample(documents(texts), SampleSize(rows=50))
    assert row_count == 500 and 30 < len(sample) <= 50
    assert collect_sample(
        documents(texts[::-1] + texts[:1] * 300).repartition(5), SampleSize(rows=50)
    ) == (sample, 800)
    assert len(collect_sample(documents(texts), SampleSize(text_bytes=2000))[0]) < 30


def test_evaluates_and_filters_edge_case_rows(added_to_awkward, awkward, fitted):
    for row in added_to_awkward(
        lambda docs: rules.evaluate_quality(docs, fitted), "kept"
    ):
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == plain.text_counts(row.text)
        assert row.kept == (row.n_words > 0)
    conflicting_columns_df = awkward.withColumns(
        {"kept": lit(False), "n_words": lit("many")}
    )
    filtered_df = rules.drop_low_quality(conflicting_columns_df, fitted)
    assert filtered_df.dtypes == conflicting_columns_df.dtypes
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        conflicting_columns_df.filter("length(text) > 9")
    )


def test_models_predict_one_half_when_a_class_has_no_examples(spark):
    empty_df = make_mixed_quality_docs(spark, [])
    positives_df = make_mixed_quality_docs(spark, [1, 2, 3])
    assert rules.fit_quality_model(positives_df).probability(b"text") == 0.5
    assert rules.fit_quality_model(empty_df).probability(b"text") == 0.5
    assert (
        unlabelled.fit_classifier(empty_df, positives_df).model.probability(b"text")
        == 0.5
    )


def test_learns_classifier_and_class_prior_without_negative_labels(
    spark, added_to_awkward
):
    trusted_df = (
        make_mixed_quality_docs(spark, range(2000, 2600))
        .filter("label = 1")
        .drop("label")
    )
    with_duplicates_df = make_mixed_quality_docs(spark, [*range(800), *[0] * 400]).drop(
        "label"
    )
    classifier = unlabelled.fit_classifier(trusted_df, with_duplicates_df)
    assert classifier.prior == pytest.approx(0.75, abs=0.03)
    scored = to_pandas(
        unlabelled.score_quality(
            make_mixed_quality_docs(spark, range(1000, 1200)), classifier
        )
    )
    assert ((scored.score >= 0.7) == (scored.label == 1)).mean() > 0.98
    for row in added_to_awkward(
        lambda docs: unlabelled.score_quality(docs, classifier), "score"
    ):
        assert (
            row.score >= 0.7
            if plain.WORD_PATTERN.search(row.text or "")
            else row.score == 0
        )


def test_learns_spam_pattern_missing_from_sample(spark, documents):
    def make_spam_docs(seeds):
        # The slogan is made up for the test.
        return documents(
            [
                plain.generate_text(100, seed) + " buy cheap quartz watches now" * 4
                for seed in seeds
            ]
        )

    size = SampleSize(rows=200)
    trusted_df = (
        make_mixed_quality_docs(spark, range(2000, 2600))
        .filter("label = 1")
        .select("text")
    )
    spam_df = make_spam_docs(range(5000, 5200)).select("text")
    spam_df = spam_df.subtract(
        bottom_k_sample(spam_df, SampleSize(rows=100))[0].select("text")
    )
    mixed_df = make_mixed_quality_docs(spark, range(800)).select("text").union(spam_df)
    assert bottom_k_sample(mixed_df, size)[0].filter("text LIKE '%watches%'").isEmpty()
    model = unlabelled.fit_classifier(trusted_df, mixed_df, size).model
    assert (
        max(
            model.probability(row.text.encode())
            for row in make_spam_docs(range(6000, 6020)).collect()
        )
        < 0.5
    )
    held_out_rows = make_mixed_quality_docs(spark, range(1000, 1200)).collect()
    assert (
        np.mean(
            [
                (model.probability(row.text.encode()) >= 0.7) == row.label
                for row in held_out_rows
            ]
        )
        > 0.98
    )


def test_training_steps_do_not_leak_weight_files(spark, monkeypatch):
    trusted_df = make_mixed_quality_docs(spark, range(2000, 2040)).select("text")
    mixed_df = make_mixed_quality_docs(spark, range(80)).select("text")
    monkeypatch.setattr(linear, "_STEPS", 6)
    files_before = set(os.listdir(spark.sparkContext._temp_dir))
    unlabelled.fit_classifier(trusted_df, mixed_df, SampleSize(rows=20))
    # Only the two passes that estimate the class prior may leave model files on disk.
    assert len(set(os.listdir(spark.sparkContext._temp_dir)) - files_before) <= 2


@pytest.mark.parametrize("shift", [0.0, -4.0])
def test_non_negative_risk_derivatives_match_finite_differences(shift):
    rng, prior = random.Random(3), 0.7
    margins = np.array([rng.gauss(0, 1) + shift * (i >= 5) for i in range(12)])

    def objective(values):
        positive_probs = sigmoid(values[:5])
        unlabelled_probs = sigmoid(values[5:])
        negative_risk = (unlabelled_probs.mean() - prior * positive_probs.mean()) / (
            1 - prior
        )
        assert (negative_risk < 0) == (shift < 0)
        return (
            1 - positive_probs.mean() + negative_risk
            if negative_risk >= 0
            else -negative_risk
        ) / 2

    numeric_gradient = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in np.eye(12) * 1e-6
    ]
    analytic_gradient = np.concatenate(
        unlabelled.non_negative_risk_derivatives(prior)(margins[:5], margins[5:])
    )
    np.testing.assert_allclose(analytic_gradient, numeric_gradient, atol=1e-8)


def test_sample_is_collected_in_small_batches_sorted_by_sampling_key(documents):
    docs = documents([plain.generate_text(20, seed) for seed in range(600)])
    sample, _ = collect_sample_measurements(
        docs, SampleSize(), lambda text: (len(text),), "bytes long"
    )
    sampling_keys = sample["draw"].to_pylist()
    assert len(sampling_keys) == 600 and sampling_keys == sorted(sampling_keys)
    assert max(map(len, sample.to_batches())) < 200


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*TEXT_FRAGMENTS, "a b a ", "Z9"]), max_size=40))
def test_ngram_features_match_reference(fragments):
    def hash_ngrams(tokens, n):
        windows = zip(*[tokens[offset:] for offset in range(n)])
        return [
            sum(token * int(GOLDEN_GAMMA) ** (n - i) for i, token in enumerate(window))
            % 2**64
            >> 48
            for window in windows
        ]

    text = "".join(fragments)
    word_hashes = [xxhash.xxh3_64_intdigest(word) for word in text.encode().split()]
    trigrams = [word_hashes[max(0, i - 2) : i + 1] for i in range(len(word_hashes))]
    repeat_types = [
        1 if trigram[-2:-1] == trigram[-1:] else 2 * (trigram in trigrams[:i])
        for i, trigram in enumerate(trigrams)
    ]
    code_points = list(map(ord, text))
    shapes = [
        int(ngrams._SHAPES.take(code_point, mode="clip")) for code_point in code_points
    ]
    feature_groups = (
        hash_ngrams(word_hashes, 1) + hash_ngrams(word_hashes, 2),
        hash_ngrams(code_points, 3),
        hash_ngrams(shapes, 4),
        hash_ngrams(repeat_types, 2),
    )
    counts = sorted(
        Counter(
            group_id << 16 | bucket
            for group_id, group in enumerate(feature_groups)
            for bucket in group
        ).items()
    )
    indices, values = ngrams.features(text.encode())
    assert indices.tolist() == [index for index, _ in counts]
    np.testing.assert_allclose(
        values**2,
        [count / len(feature_groups[index >> 16]) for index, count in counts],
        rtol=1e-6,
    )


@pytest.mark.parametrize("only_trusted", [0, 10])
def test_prior_estimation_scores_shared_texts_once(spark, monkeypatch, only_trusted):
    trusted_df = make_mixed_quality_docs(spark, [20, 20, *range(20, 40 + only_trusted)])
    mixed_df = make_mixed_quality_docs(spark, range(40))
    models = [
        LinearModel(np.random.default_rng(seed).normal(size=ngrams.NUM_FEATURES), 0.0)
        for seed in (1, 2)
    ]
    expected = [
        np.bincount(to_pandas(unlabelled._score_bins(df, *models)).bin, minlength=500)
        for df in (trusted_df, mixed_df)
    ]
    scored_counts = []
    original_measure = unlabelled.measure_texts
    monkeypatch.setattr(
        unlabelled,
        "measure_texts",
        lambda df, *args: scored_counts.append(df.count())
        or original_measure(df, *args),
    )
    np.testing.assert_array_equal(
        unlabelled._score_histograms(trusted_df, mixed_df, *models), expected
    )
    assert sum(scored_counts) == 40 + only_trusted
