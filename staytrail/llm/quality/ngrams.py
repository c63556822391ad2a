"""Convert text to a sparse feature vector of hashed word and character n-grams."""

import unicodedata

import numpy as np

from staytrail.llm.hashing import GOLDEN_GAMMA, ngram_hashes, word_hashes

# Each of the four feature families is hashed into its own index range.
_FAMILY_BITS = 16
NUM_FEATURES = 4 << _FAMILY_BITS

# Sparse vector: (unique feature indices, values).
Features = tuple[np.ndarray, np.ndarray]

# Character shapes: uppercase letters map to "A", other letters to "a" and digits to "0". Punctuation is unchanged.
_SHAPE_OF_CATEGORY = {
    "Lu": "A",
    "Ll": "a",
    "Lo": "a",
    "Lm": "a",
    "Mn": "a",
    "Mc": "a",
    "Nd": "0",
}
_SHAPES = np.array(
    [
        ord(_SHAPE_OF_CATEGORY.get(unicodedata.category(chr(code)), chr(code)))
        for code in range(0x3040)
    ]
    + [ord("a")],
    np.uint16,
)


def features(text: bytes) -> Features:
    """Extract hashed n-gram features from the full text.

    The four families are word unigrams and bigrams, character trigrams, character-shape 4-grams and repetition-code
    bigrams. Each value is the square root of the n-gram's relative frequency within its family, so every family has
    unit L2 norm regardless of text length.
    """
    words = word_hashes(text.split())
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    families = (
        np.concatenate([words, ngram_hashes(words, 2)]),
        ngram_hashes(code_points, 3),
        ngram_hashes(_SHAPES.take(code_points, mode="clip"), 4),
        ngram_hashes(_repetition_codes(words), 2),
    )
    for family_index, hashes in enumerate(families):
        hashes *= GOLDEN_GAMMA
        hashes >>= 64 - _FAMILY_BITS
        hashes += family_index << _FAMILY_BITS
    buckets = np.concatenate(families, dtype=np.int32)
    buckets.sort()
    boundaries = _run_boundaries(buckets)
    indices = buckets.take(boundaries[:-1])
    family_sizes = np.array([len(hashes) for hashes in families], float)
    return indices, np.sqrt(
        (boundaries[1:] - boundaries[:-1]) / family_sizes.take(indices >> _FAMILY_BITS),
        dtype=np.float32,
    )


def _repetition_codes(words: np.ndarray) -> np.ndarray:
    """Encode each word as 1 if it repeats the previous word, else 2 if it ends a previously seen trigram, else 0."""
    codes = np.zeros(len(words), np.uint64)
    trigrams = ngram_hashes(words, 3)
    boundaries = _run_boundaries(np.sort(trigrams))
    if len(boundaries) <= len(trigrams):
        codes[2:] = 2
        # A stable sort would also find the first occurrence of each trigram, but is several times slower.
        codes[2:][np.minimum.reduceat(trigrams.argsort(), boundaries[:-1])] = 0
    codes[1:][words[1:] == words[:-1]] = 1
    return codes


def _run_boundaries(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end index of the last run."""
    is_boundary = np.empty(len(sorted_values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]
