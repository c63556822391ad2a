import random
import re

import numpy as np
import pytest
import xxhash

from staytrail.llm.decontamination import (
    MatchConfig,
    drop_leaks,
    find_leaks,
    mark_leaks,
)
from staytrail.operators.summaries import create_small_df
from tests.checks import collect_sorted_rows
from tests.llm.plain import replace_random_words, generate_text

BENCHMARK_ITEMS = [
    generate_text(num_words, f"item {num_words}") for num_words in (8, 14, 30, 31, 60)
]


def benchmark(spark, rows):
    return create_small_df(spark, rows, "item_id long, text string")


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def fingerprint(words):
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in words], np.uint64
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(len(words), 64).astype(int)
    return np.array([len(word) for word in words]) @ (2 * bits - 1) > 0


def find_best_window(text, item, config):
    """Search every window and return the best match as (similarity, Hamming distance, offset), or None."""

    def make_shingles(words):
        return {
            " ".join(words[i : i + config.shingle_words])
            for i in range(len(words) - config.shingle_words + 1)
        }

    words = split_words(text)
    item_words = split_words(item)
    candidates = []
    for start in range(len(words)):
        window = words[start : start + len(item_words)]
        left = make_shingles(window)
        right = make_shingles(item_words)
        similarity = sum(map(len, left & right)) / max(
            sum(map(len, left)), sum(map(len, right))
        )
        if similarity >= config.similarity:
            candidates.append(
                (
                    similarity,
                    int((fingerprint(window) != fingerprint(item_words)).sum()),
                    start,
                )
            )
    within_radius = [window for window in candidates if window[1] <= config.radius]
    return max(within_radius, key=lambda window: (window[0], -window[2]), default=None)


@pytest.mark.parametrize(
    "match", [MatchConfig(), MatchConfig(shingle_words=3, similarity=0.5, radius=7)]
)
def test_leaks_match_brute_force_window_search(
    spark, documents, many_partitions, match
):
    rng = random.Random(6)
    offsets = [0, 3, 230, 250, 256, 500]
    texts = [
        f"{generate_text(rng.choice(offsets), i)} {replace_random_words(item, i % 4, i)} {generate_text(9, i)}"
        for i, item in enumerate(BENCHMARK_ITEMS * 5)
    ]
    texts += [
        BENCHMARK_ITEMS[4].rsplit(" ", 4)[0],
        " ".join(BENCHMARK_ITEMS * 2),
        generate_text(300, "clean"),
    ]
    pairs = [
        (doc, item) for doc in range(len(texts)) for item in range(len(BENCHMARK_ITEMS))
    ]
    expected = [
        (doc, item, *best)
        for doc, item in pairs
        if (best := find_best_window(texts[doc], BENCHMARK_ITEMS[item], match))
    ]
    leaks_df = find_leaks(
        documents(texts), benchmark(spark, enumerate(BENCHMARK_ITEMS)), match
    )
    assert collect_sorted_rows(leaks_df) == sorted(expected, key=repr)
    assert len(expected) > 12 and any(
        0 < distance and similarity < 1 for *_, similarity, distance, _ in expected
    )


def test_drops_embedded_or_reformatted_items_but_keeps_fragments(spark, documents):
    item = BENCHMARK_ITEMS[3]
    long_item = generate_text(700, "long item")
    texts = [
        f"{generate_text(30_000, 'long')} {item}",
        "(" + item.upper().replace(" ", ",\n  ") + ")",
        f"{generate_text(900, 'before')} {long_item} {generate_text(20, 'after')}",
        " ".join(item.split()[:15]),
        " ".join(reversed(item.split())),
    ]
    clean_df = drop_leaks(
        documents(texts), benchmark(spark, [(0, item), (1, long_item)])
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(3,), (4,)]


def test_default_radius_has_high_recall_on_truncated_items(spark, documents):
    items = [generate_text(40, f"quoted {i}") for i in range(100)]
    texts = [
        f"{generate_text(12, i)} {item.rsplit(' ', 6)[0]} {generate_text(20, item)}"
        for i, item in enumerate(items)
    ]
    expected = {
        (i, i)
        for i, item in enumerate(items)
        if find_best_window(texts[i], item, MatchConfig(radius=64))
    }
    actual = set(
        collect_sorted_rows(
            find_leaks(documents(texts), benchmark(spark, enumerate(items))),
            "doc_id",
            "item_id",
        )
    )
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 60


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark, added_to_awkward):
    def make_passage(seed):
        return " ".join(generate_text(80, seed).split()[20:50])

    edge_cases = [
        (0, None),
        (1, ""),
        (2, "ka lo"),
        *[(3, make_passage("repeated"))] * 2,
        (3, make_passage("one")),
    ]
    items = benchmark(
        spark,
        [*edge_cases, (None, make_passage("other")), (4, make_passage("anonymous"))],
    )
    rows = added_to_awkward(lambda docs: mark_leaks(docs, items), "similarity")
    expected = {5: (True, 1, 1.0), 6: (True, 2, 1.0)}
    for row in rows:
        assert (row.contaminated, row.n_items, row.similarity) == expected.get(
            row.doc_id, (False, 0, 0)
        )


def test_empty_benchmark_drops_no_rows(spark, awkward):
    assert collect_sorted_rows(
        drop_leaks(awkward, benchmark(spark, []))
    ) == collect_sorted_rows(awkward)
