"""Shingle sets, their MinHash signatures and the band keys under which similar sets meet (Broder 1997)."""

import math
from itertools import accumulate

import numpy as np

from staytrail.llm.hashing import ngram_hashes, random_bits, mix64, word_hashes
from staytrail.names import SEED

# Shingles are hashed in slices of this many, which keeps the work in the processor's cache for texts of any length.
_SLICE = 256


class MinHash:
    """What makes two texts near duplicates, and the hash functions that find them.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``percent`` / 100. The number of bands
    and the agreement asked of two signatures follow from ``miss``: each of the two filters loses a pair that is just at
    the threshold with at most that probability, and a more similar pair with far less.
    """

    def __init__(
        self,
        percent: int = 80,
        shingle_words: int = 5,
        band_rows: int = 6,
        miss: float = 1e-6,
        seed: int = SEED,
    ):
        if not 0 < percent < 100:
            raise ValueError("The similarity must be between 1 and 99 percent.")
        self.percent = percent
        self.shingle_words = shingle_words
        self.bands = math.ceil(
            math.log(miss) / math.log1p(-((percent / 100) ** band_rows))
        )
        hashes = self.bands * band_rows
        self.least_agreement = _binomial_quantile(hashes, percent / 100, miss)
        self._factors = random_bits(hashes, seed, "factors")
        self._addends = random_bits(hashes, seed, "addends")
        self._band_factors = random_bits(hashes, seed, "bands")

    def shingles(self, text: bytes) -> np.ndarray:
        """The distinct shingles of a text as sorted 64-bit hashes.

        Words are split at ASCII white space and A to Z are lower-cased. A text of fewer words than a shingle has one
        shingle, of all its words, and a text without words has none.
        """
        words = word_hashes(text.lower().split())
        grams = np.sort(
            mix64(
                ngram_hashes(words, max(1, min(self.shingle_words, len(words))))
            ).view(np.int64)
        )
        return np.concatenate([grams[:1], grams[1:][grams[1:] != grams[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The set's minimum under each hash function, from the strongly universal multiply-add-shift family."""
        keys = shingles.view(np.uint64) >> np.uint64(32)
        least = np.full(len(self._factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SLICE):
            hashed = keys[start : start + _SLICE, None] * self._factors
            hashed += self._addends
            np.minimum(least, hashed.min(axis=0), out=least)
        return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One key for each band of the signature. Different bands use different keys."""
        terms = signature.view(np.uint32) * self._band_factors
        return terms.reshape(self.bands, -1).sum(axis=1).view(np.int64)

    def similar(self, shared, either):
        """Whether sets with ``shared`` shingles in common and ``either`` in all are linked, for arrays or columns."""
        return 100 * shared >= self.percent * either


def _binomial_quantile(trials: int, chance: float, tail: float) -> int:
    """The largest count such that fewer successes have a probability of at most ``tail``."""
    logs = (
        math.log(math.comb(trials, count))
        + count * math.log(chance)
        + (trials - count) * math.log1p(-chance)
        for count in range(trials + 1)
    )
    return sum(below <= tail for below in accumulate(map(math.exp, logs)))
