import random
from itertools import permutations

import pytest

from staytrail.llm.dedup import linking
from staytrail.llm.dedup.components import connected_components
from staytrail.llm.dedup.duplicates import drop_near_duplicates, group_near_duplicates
from staytrail.llm.dedup.linking import BlockSize
from staytrail.llm.dedup.minhash import MinHash
from staytrail.operators.summaries import create_small_df
from tests.checks import collect_sorted_rows
from tests.llm import plain


def collect_duplicate_groups(docs, threshold_pct, block_size=BlockSize()):
    return {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            group_near_duplicates(docs, MinHash(threshold_pct), block_size)
        )
    }


@pytest.fixture(scope="module")
def texts():
    """Map random ids to duplicates, two related clusters near the threshold, a chain, boilerplate and short texts."""
    base = plain.generate_text(200, "family")
    chain = [plain.generate_text(200, "chain")]
    variant = plain.replace_random_words(base, 5, "cousin")
    boilerplate = plain.generate_text(150, "boilerplate")
    for step in range(25):
        chain.append(plain.replace_random_words(chain[-1], 2, step))
    corpus = [
        *[base] * 40,
        *[plain.replace_random_words(base, 1 + i % 6, i) for i in range(90)],
        *[plain.replace_random_words(variant, 1 + i % 4, -i) for i in range(40)],
        *[f"{boilerplate} {plain.generate_text(40, i)}" for i in range(30)],
        *chain,
        *[
            "One two",
            "one\tTWO\n",
            "two one",
            "one two ",
            "É b",
            "é b",
            "a b c d e",
            "a a a a a a",
            "a a a a a",
            "a",
        ],
    ]
    return dict(zip(random.Random(2).sample(range(-500, 500), len(corpus)), corpus))


@pytest.mark.parametrize(
    ("percent", "size"),
    [(85, BlockSize()), (85, BlockSize(documents=8)), (80, BlockSize(20))],
)
def test_groups_match_all_pairs_reference_for_any_block_size(
    documents, texts, percent, size
):
    assert collect_duplicate_groups(
        documents(texts), percent, size
    ) == plain.near_duplicate_groups(texts, percent)


def test_groups_match_reference_without_broadcast_joins(
    documents, texts, many_partitions
):
    actual = collect_duplicate_groups(
        documents(texts).repartition(5), 85, BlockSize(documents=30)
    )
    assert actual == plain.near_duplicate_groups(texts, 85)


def test_similarity_threshold_is_exact(documents):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    actual = collect_duplicate_groups(
        documents(
            [
                make_text("a", 100),
                make_text("a", 85),
                make_text("b", 100),
                make_text("b", 84),
            ]
        ),
        85,
    )
    assert actual == {
        0: (100, 0, True),
        1: (85, 0, False),
        2: (100, 2, True),
        3: (84, 3, True),
    }


def test_near_duplicate_and_boilerplate_clusters_skip_cross_block_comparison(
    documents, monkeypatch
):
    unsettled_counts = []

    def record_unsettled_count(members, *_):
        unsettled_counts.append(members.filter("NOT settled").count())
        return members.select("doc_id", "root").limit(0)

    monkeypatch.setattr(linking, "_link_across_blocks", record_unsettled_count)
    base = plain.generate_text(300, "base")
    boilerplate = plain.generate_text(150, "boilerplate")
    near_duplicates = [plain.replace_random_words(base, 1, i) for i in range(150)]
    boilerplate_texts = [
        f"{boilerplate} {plain.generate_text(40, i)}" for i in range(150)
    ]
    actual = collect_duplicate_groups(
        documents(near_duplicates + boilerplate_texts), 85, BlockSize(documents=10)
    )
    assert [group for _, group, _ in map(actual.get, range(300))] == [0] * 150 + list(
        range(150, 300)
    )
    assert unsettled_counts == [0]


def test_templated_pages_are_compared_only_to_pages_with_little_unique_text(
    documents, monkeypatch
):
    paired_row_counts = []
    original_pair_blocks = linking._in_pairs_of_blocks

    def record_paired_row_count(members, size):
        paired_df = original_pair_blocks(members, size)
        paired_row_counts.append(paired_df.count())
        return paired_df

    def make_page(num_unique_words, page):
        return " ".join(
            [
                plain.generate_text(200, "template"),
                *[f"p{page}w{i}" for i in range(num_unique_words)],
            ]
        )

    monkeypatch.setattr(linking, "_in_pairs_of_blocks", record_paired_row_count)
    pages = {page: make_page(18 + page % 17, page) for page in range(120)}
    assert all(
        is_kept
        for _, _, is_kept in collect_duplicate_groups(
            documents(pages), 85, BlockSize(documents=10)
        ).values()
    )
    assert paired_row_counts == [0]
    texts = pages | {page: make_page(page - 190, page) for page in (200, 203, 206, 207)}
    assert collect_duplicate_groups(
        documents(texts), 85, BlockSize(documents=10)
    ) == plain.near_duplicate_groups(texts, 85)


def test_all_members_are_paired_unless_both_settled_or_both_peripheral(spark):
    flags = {member: (member % 2 == 0, member % 3 == 0) for member in range(40)}
    rows = [
        (-1, member, member, 1, [member], [0], *member_flags)
        for member, member_flags in flags.items()
    ]
    base_schema = "pivot long, doc_id long, root long, n_shingles int, shingles array<long>, signature array<int>"
    members = create_small_df(
        spark, rows, f"{base_schema}, settled boolean, peripheral boolean"
    )
    paired_rows = linking._in_pairs_of_blocks(members, BlockSize(documents=4)).collect()
    candidate_pairs = {
        (left.shingles[0], right.shingles[0])
        for left, right in permutations(paired_rows, 2)
        if (left.first, left.second) == (right.first, right.second)
        and left.partner == right.block
    }
    assert candidate_pairs == {
        (a, b)
        for a, b in permutations(flags, 2)
        if not any(map(all, zip(flags[a], flags[b])))
    }


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHash()
    base = plain.generate_text(3000, "base")
    variant = plain.replace_random_words(base, 150, 1)
    base_signature, variant_signature = (
        minhash.signature(minhash.shingles(text.encode())) for text in (base, variant)
    )
    jaccard = len(plain.shingles(base) & plain.shingles(variant)) / len(
        plain.shingles(base) | plain.shingles(variant)
    )
    assert (base_signature == variant_signature).mean() == pytest.approx(
        jaccard, abs=0.1
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 400)],
        *[(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(120)],
    ]
    actual = connected_components(
        create_small_df(
            spark, [*edges, *edges[:5], (7, 7), (7, None)], "a long, b long"
        )
    )
    expected = plain.components(range(800), edges)
    assert collect_sorted_rows(actual) == sorted(
        [pair for pair in expected.items() if pair[0] != pair[1]], key=repr
    )


def test_edge_case_rows_form_singleton_groups(awkward, awkward_rows):
    max_text_by_id = {
        doc_id: text
        for doc_id, text, _ in sorted(awkward_rows, key=lambda row: row[1] or "")
        if doc_id
    }
    expected_docs = [
        *max_text_by_id.items(),
        *[(None, text) for doc_id, text, _ in awkward_rows if doc_id is None],
    ]
    expected_groups = [
        (doc_id, len(plain.shingles(text)), doc_id, True)
        for doc_id, text in expected_docs
    ]
    assert collect_sorted_rows(group_near_duplicates(awkward, MinHash())) == sorted(
        expected_groups, key=repr
    )
    deduplicated_df = drop_near_duplicates(awkward, MinHash())
    assert deduplicated_df.dtypes == awkward.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sorted(
        expected_docs, key=repr
    )
    assert group_near_duplicates(awkward.limit(0), MinHash()).isEmpty()
