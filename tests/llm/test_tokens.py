import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from staytrail.llm import corpus
from staytrail.llm.queries import TOKENIZER_FILE
from staytrail.llm.tokens import SPACE, TokenCounter, Vocabulary, count_tokens


def make_reference_token_counter(vocabulary):
    """Return a function that counts tokens by encoding with a unigram tokenizer built from the same vocabulary."""
    min_score = min(vocabulary.scores.values())
    pieces = [
        ("<unk>", min_score),
        *vocabulary.scores.items(),
        *[(f"<0x{byte:02X}>", min_score) for byte in range(256)],
    ]
    tokenizer = Tokenizer(
        models.Unigram(pieces, unk_id=0, byte_fallback=vocabulary.byte_fallback)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    return lambda text: len(tokenizer.encode(vocabulary.normalize(text or "")).ids)


@pytest.fixture(scope="module")
def public():
    return Vocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_with_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(7)
    for _ in range(60):
        pieces = [
            rng.choice(["", SPACE]) + "".join(rng.choices("abé", k=rng.randint(1, 4)))
            for _ in range(25)
        ]
        vocabulary = Vocabulary(
            {piece: -float(len(piece) + rng.randint(0, 1)) for piece in pieces},
            byte_fallback,
        )
        counter = TokenCounter(vocabulary)
        reference_counter = make_reference_token_counter(vocabulary)
        for text in [
            "".join(rng.choices("aaabbbé 😀", k=rng.randint(0, 90))) for _ in range(40)
        ]:
            assert counter.count(text) == reference_counter(text), (
                vocabulary.scores,
                text,
            )


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {SPACE: -1.0, "a": -1.0, "bc": -2.0, f"{SPACE}ab": -3.0, "c": -1.0}
    assert TokenCounter(Vocabulary(scores)).count("abc") == 3


def test_counts_match_reference_for_public_vocabulary_on_sample_documents(
    spark, sample_folder, public
):
    reference_counter = make_reference_token_counter(public)
    rows = count_tokens(
        corpus.read(spark, sample_folder, "documents"), public
    ).collect()
    assert [row.n_tokens for row in rows] == [
        reference_counter(row.text) for row in rows
    ]


def test_counts_match_reference_for_edge_cases_and_very_long_word(
    added_to_awkward, documents, public
):
    reference_counter = make_reference_token_counter(public)
    extra_rows = count_tokens(
        documents(["ab" * 100_000, "<s> 𓀀𓀁\x00 日本語", "   "]), public
    ).collect()
    for row in [
        *added_to_awkward(lambda docs: count_tokens(docs, public), "n_tokens"),
        *extra_rows,
    ]:
        assert row.n_tokens == reference_counter(row.text)
