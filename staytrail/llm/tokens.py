"""Token counting for unigram tokenizers, without materializing the tokens.

Aho-Corasick finds every vocabulary piece that occurs in a word. The Viterbi recursion over these matches keeps only the
best score and its piece count for each prefix, so no lattice or backtracking is needed.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from staytrail.llm.batches import measure_texts

# The space marker used by unigram tokenizers, and their unknown-character penalty relative to the lowest piece score.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

# Limits of the per-task token count cache: number of words, and characters per word.
_WORD_CACHE_SIZE = 2**18
_MAX_CACHED_WORD_LENGTH = 64


def mark_spaces(text: str) -> str:
    """Apply the default normalization: prepend a space to non-empty text and replace every space with ``SPACE``."""
    return SPACE + text.replace(" ", SPACE) if text else ""


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise, consecutive unknown
    characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load pieces, scores and normalization from a SentencePiece model file. Special tokens count as plain text.

        BPE models also have scores, but their encoder does not maximize the total score. For these models, the counts
        are those of a unigram tokenizer with the same pieces and scores.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(id_): model.get_score(id_)
            for id_ in ids
            if not any(check(id_) for check in reserved_checks)
        }
        return cls(
            scores, any(map(model.is_byte, ids)), lambda text: model.normalize(text)
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the best segmentation of the full text, without a shuffle.

    Counts match the ``tokenizers`` library's Unigram model with the Metaspace pre-tokenizer: each word is segmented
    independently, and ties go to the path with the longer last piece. A null or empty text has no tokens. Time and
    memory are linear in the text length. Every row is counted, including duplicates.
    """
    counter = TokenCounter(vocabulary)
    return measure_texts(
        docs,
        lambda text: (counter.count(text.decode(errors="replace")),),
        "n_tokens long",
    )


class TokenCounter:
    """A per-task token counter. The automaton and word cache are built lazily within the task."""

    def __init__(self, vocabulary: Vocabulary):
        if not any(vocabulary.scores):
            raise ValueError("The vocabulary has no pieces.")
        self.vocabulary = vocabulary
        self.unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY

    def count(self, text: str) -> int:
        prefix, *words = self.vocabulary.normalize(text).split(SPACE)
        cached_count = self._remembered
        return self._viterbi(prefix) + sum(
            [
                (
                    cached_count(word)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                    else self._viterbi(SPACE + word)
                )
                for word in words
            ]
        )

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return lru_cache(_WORD_CACHE_SIZE)(lambda word: self._viterbi(SPACE + word))

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.vocabulary.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    def _viterbi(self, word: str) -> int:
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        # Matches are ordered by end position, longest first. Only a strictly higher score replaces the current best.
        matches = self._pieces.iter(word)
        sentinel = (-1, (0, 0.0))
        match_end, (length, score) = next(matches, sentinel)
        for position, character in enumerate(word):
            best_score = -math.inf
            best_count = 0
            min_length = 0
            while match_end == position:
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    best_count = counts[-length] + 1
                min_length = length
                match_end, (length, score) = next(matches, sentinel)
            is_unknown = (
                min_length != 1 and scores[-1] + self.unknown_score > best_score
            )
            if is_unknown:
                num_tokens = (
                    len(character.encode())
                    if self.vocabulary.byte_fallback
                    else int(not prev_is_unknown)
                )
                best_score = scores[-1] + self.unknown_score
                best_count = counts[-1] + num_tokens
            scores.append(best_score)
            counts.append(best_count)
            prev_is_unknown = is_unknown
        return counts[-1]
