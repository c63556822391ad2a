"""64-bit word and n-gram hashes that are deterministic across machines and runs."""

from collections.abc import Sequence

import numpy as np
import xxhash

# The constants of the SplitMix64 generator: its increment and the two multipliers of its output function.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def random_bits(count: int, *seed: int | str) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit integers that depend only on the seed, not on the NumPy version."""
    initial_state = np.uint64(
        xxhash.xxh3_64_intdigest(":".join(map(str, seed)).encode())
    )
    return mix64(np.arange(count, dtype=np.uint64) * GOLDEN_GAMMA + initial_state)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(
        np.uint64
    )


def ngram_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per n-gram of ``width`` tokens, or an empty array if there are fewer than ``width`` tokens."""
    count = max(0, len(tokens) - width + 1)
    tokens = tokens.astype(np.uint64, copy=False)
    hashes = tokens[:count].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += tokens[offset : offset + count]
    return hashes
