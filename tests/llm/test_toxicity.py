"""Tests for toxicity scoring. The insults and threats in this file are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import lit

from staytrail.llm.toxicity import grammar, lexicon
from staytrail.llm.toxicity.scoring import ClauseMatcher, score_toxicity
from staytrail.llm.toxicity.transducers import Transducer
from staytrail.operators.summaries import create_small_df
from tests.checks import physical_plan, collect_sorted_rows
from tests.llm.plain import replace_random_words, generate_text

TOXIC_TEXTS = [
    "You are an idiot.",
    "you are trash",
    "I will hurt you",
    "We are going to kill him!",
    "That is not funny, you moron.",
    "You are not clever but stupid",
    'She said hello. "Fine." You are an IDIOT',
    'An open quotation " ends with its line.\nYou idiot',
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't a stupid idiot.",
    "Take out the trash.",
    "Thank you. The trash is collected on Mondays.",
    "I will never hurt you",
    "I will kill the process.",
    "Smoking can kill you.",
    'The note read "you idiot" in red.',
    "The witness said the neighbour was a moron.",
]


def test_scores_clauses_by_grammatical_structure(documents):
    scored_df = score_toxicity(documents(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    assert {row.text for row in scored_df.collect() if row.score >= 0.3} == set(
        TOXIC_TEXTS
    )
    assert "Exchange" not in physical_plan(scored_df)
    assert (
        physical_plan(scored_df.filter("score > 0.5 AND n_clauses > 0")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_clause_log_odds_equal_sum_of_arc_weights():
    log_odds = ClauseMatcher({"dolt": 0.5}).clause_odds(
        b"dolt. you dolt. nothing. said dolt. not dolt. will stab you"
    )
    assert log_odds == pytest.approx(
        [0, grammar.TARGETED, grammar.REPORTED, grammar.PRIOR + grammar.THREATENING]
    )


def test_composition_matches_running_transducers_in_sequence():
    rng, alphabet = random.Random(1), "abc"

    def make_random_transducer():
        arcs = {
            (state, symbol): (rng.randrange(4), rng.choice(alphabet), rng.random())
            for state, symbol in arc_keys
        }
        return Transducer(0, lambda state, symbol: arcs[state, symbol])

    def transduce(transducer, symbols):
        transitions = transducer.table(alphabet)
        state = 0
        outputs = []
        total_weight = 0.0
        for symbol in symbols:
            state, output, weight = transitions[state][symbol]
            outputs = [*outputs, output]
            total_weight = total_weight + weight
        return outputs, total_weight

    arc_keys = [(state, symbol) for state in range(4) for symbol in alphabet]
    first = make_random_transducer()
    second = make_random_transducer()
    symbols = rng.choices(alphabet, k=200)
    intermediate, first_weight = transduce(first, symbols)
    expected, second_weight = transduce(second, intermediate)
    assert transduce(first.compose(second), symbols) == (
        expected,
        pytest.approx(first_weight + second_weight),
    )


def test_learns_new_insults_but_not_words_from_near_duplicates(spark, documents):
    insults = ["grubnik", "snarfel", "wozz"]
    duplicated_text = " ".join(f"rare{i}" for i in range(80))
    rows = [
        *[(generate_text(60, seed), 0) for seed in range(300)],
        *[
            (f"{generate_text(60, -seed)} {insults[seed % 3]}", 1)
            for seed in range(1, 40)
        ],
        *[
            (f"{replace_random_words(duplicated_text, 2, seed)} wozz", 1)
            for seed in range(15)
        ],
        *[(None, 1), ("", 0), ("unlabelled grubnik", None)],
    ]
    learned = lexicon.learn_insults(
        create_small_df(spark, rows, "text string, label int")
    )
    assert learned.keys() - lexicon.COMMON_INSULTS.keys() == {
        *insults,
        "grubn*",
        "snarf*",
    }
    test_df = documents(
        [
            f"{generate_text(9000, 'new')} Grubniks!",
            generate_text(9000, "clean"),
            duplicated_text,
        ]
    )
    assert collect_sorted_rows(
        score_toxicity(test_df, learned).filter("score >= 0.3"), "doc_id"
    ) == [(0,)]


@pytest.mark.parametrize(("edits", "label"), [(0, 1), (1, 1), (1, 0)])
def test_large_duplicate_cluster_does_not_change_learned_insults(spark, edits, label):
    def make_text(seed):
        return " ".join(
            f"w{i}" for i in random.Random(seed).choices(range(3000), k=150)
        )

    insults = ["grub", "snarf", "wozz"]
    rows = [
        *[(make_text(seed), 0) for seed in range(540)],
        *[(f"{make_text(seed)} {insults[seed % 3]}", 1) for seed in range(540, 600)],
        *[
            (f"{replace_random_words(make_text('copied'), edits, seed)} wozz", label)
            for seed in range(300)
        ],
    ]
    learned = lexicon.learn_insults(
        create_small_df(spark, rows, "text string, label int")
    )
    assert learned.keys() - lexicon.COMMON_INSULTS.keys() == set(insults)
    assert min(map(learned.get, insults)) > 0.8


def test_learns_rare_insult_among_many_terms_with_higher_support(spark):
    rng = random.Random(0)
    word_lists = [[] for _ in range(40)]
    for i in range(51_000):
        for words in rng.sample(word_lists, 6):
            words.append(str(i))
    rows = [
        *[(f"clean {i}x", 0) for i in range(540)],
        *[(" ".join(words), 1) for words in word_lists],
        *[(f"wozz {i}x", 1) for i in range(4)],
    ]
    learned = lexicon.learn_insults(
        create_small_df(spark, rows, "text string, label int")
    )
    assert learned.keys() - lexicon.COMMON_INSULTS.keys() == {"wozz"}


@pytest.mark.parametrize("label", [None, 0, 1])
def test_returns_default_lexicon_for_single_class(documents, label):
    labelled_df = documents(["some text"] * 20).withColumn(
        "label", lit(label).cast("int")
    )
    assert lexicon.learn_insults(labelled_df) == lexicon.COMMON_INSULTS


def test_returns_default_lexicon_for_too_few_rows(spark):
    labelled_df = create_small_df(
        spark, [("some text", 0), ("other text", 1)], "text string, label int"
    )
    assert lexicon.learn_insults(labelled_df) == lexicon.COMMON_INSULTS


def test_edge_case_rows_score_zero(added_to_awkward):
    assert {
        (row.score, row.n_clauses) for row in added_to_awkward(score_toxicity, "score")
    } == {(0.0, 0)}
