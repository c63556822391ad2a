import math
from collections import Counter
from fractions import Fraction

import pytest

from staytrail.llm.mixing import (
    mix_sources,
    select_mix,
    tempered_weights,
    to_integer_shares,
)
from staytrail.operators.summaries import create_small_df
from tests.checks import physical_plan, collect_sorted_rows, to_pandas


def sources(spark, sizes):
    return create_small_df(
        spark, enumerate(Counter(sizes).elements()), "doc_id long, source string"
    )


def earliest_deadline_first(weights, sizes, block_rows):
    """Return the source of each row in the mix, simulating every slot without relying on the schedule's periodicity."""
    rates = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    scheduled, order = Counter(), []
    while True:
        released = [
            source
            for source in rates
            if math.floor(scheduled[source] / rates[source]) <= scheduled.total()
        ]
        source = min(
            released,
            key=lambda source: math.ceil((scheduled[source] + 1) / rates[source]),
        )
        remaining_rows = sizes[source] - scheduled[source] * block_rows
        order += [source] * min(remaining_rows, block_rows)
        if remaining_rows < block_rows:
            return order
        scheduled[source] += 1


@pytest.mark.parametrize(
    ("weights", "block_rows"),
    [
        ({"a": 5, "b": 3, "c": 2}, 1),
        ({"a": 90, **dict.fromkeys("bcdefg", 1)}, 1),
        ({"a": 7, "b": 11, "c": 13}, 3),
    ],
)
def test_mix_matches_pfair_schedule(spark, many_partitions, weights, block_rows):
    sizes = {source: 400 if source == "a" else 131 for source in weights}
    scheduled_df = mix_sources(sources(spark, sizes), weights, block_rows)
    rows = scheduled_df.orderBy("position").collect()
    mix = [row for row in rows if row.selected]
    assert len(rows) == sum(sizes.values())
    assert [row.position for row in mix] == list(range(len(mix)))
    assert [row.source for row in mix] == earliest_deadline_first(
        weights, sizes, block_rows
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    scheduled = Counter()
    for slots, row in enumerate(mix[::block_rows], start=1):
        scheduled[row.source] += 1
        assert all(
            abs(scheduled[source] - slots * share / sum(weights.values())) < 1
            for source, share in weights.items()
        )
    assert "Python" not in physical_plan(scheduled_df)


def test_unlisted_sources_are_pooled_or_excluded(spark):
    docs = sources(spark, {"a": 10, "b": 3, None: 3, "banned": 5})
    pooled_df = select_mix(docs, {"a": 0.5, None: 0.5, "banned": 0})
    assert dict(pooled_df.groupBy("source").count().collect()) == {
        "a": 7,
        "b": 3,
        None: 3,
    }
    excluded_df = mix_sources(docs, {"a": 1}).filter("source IS DISTINCT FROM 'a'")
    assert set(
        collect_sorted_rows(excluded_df, "selected", "position", "target_weight")
    ) == {(False, None, None)}


def test_selection_depends_on_seed_not_partitioning(spark):
    docs = sources(spark, {"a": 200, "b": 20})
    weights = {"a": 1, "b": 1}
    assert collect_sorted_rows(select_mix(docs, weights)) == collect_sorted_rows(
        select_mix(docs.repartition(5), weights)
    )
    assert collect_sorted_rows(select_mix(docs, weights)) != collect_sorted_rows(
        select_mix(docs, weights, seed=1)
    )


def test_tempering_downsamples_dominant_source_and_tiny_sources_do_not_truncate_mix(
    spark,
):
    docs = sources(
        spark, {"hot": 3000, "b": 1000, "c": 1000, "tiny": 20, None: 2, "rare": 1}
    )
    weights = tempered_weights(docs)
    selected_counts = dict(
        select_mix(docs, weights).groupBy("source").count().collect()
    )
    assert Counter(row.source for row in weights.collect()) == Counter(
        ["b", "c", "hot", "rare", "tiny", None]
    )
    assert selected_counts["b"] > 850 and selected_counts["hot"] / selected_counts[
        "b"
    ] == pytest.approx(3**0.5, abs=0.02)


def test_weights_dataframe_produces_pfair_schedule(spark, many_partitions):
    weights = {"a": 7, "b": 11, None: 13}
    sizes = {"a": 400, "b": 131, None: 132, "banned": 2, "unlisted": 2}
    weights_df = create_small_df(
        spark, [*weights.items(), ("banned", 0)], "source string, weight long"
    )
    scheduled_df = mix_sources(sources(spark, sizes), weights_df, 3)
    rows = scheduled_df.orderBy("position").collect()
    assert [row.source for row in rows if row.selected] == earliest_deadline_first(
        weights, sizes, 3
    )
    assert [row.position for row in rows] == [None] * 4 + list(range(663))
    assert "Python" not in physical_plan(scheduled_df)


def test_long_tail_sources_match_their_target_weights(spark):
    docs = sources(spark, {"hot": 100_000, **{f"small{i}": 100 for i in range(2000)}})
    pdf = to_pandas(mix_sources(docs, tempered_weights(docs), 4))
    weights = pdf.groupby("source").target_weight.first()
    mix = pdf[pdf.selected]
    assert weights["hot"] == pytest.approx(100_000**0.5 / (100_000**0.5 + 2000 * 10))
    assert (mix.source != "hot").sum() == 200_000
    assert (abs(mix.groupby("source").size() - weights * len(mix)) < 4).all()
    assert ((pdf.release <= pdf.slot) & (pdf.slot < pdf.deadline)).all()
    assert sorted(mix.position) == list(range(len(mix)))


def test_sources_smaller_than_one_block_do_not_truncate_mix(spark):
    docs = sources(
        spark, {"a": 2000, "b": 2000, **{f"small{i}": 3 for i in range(100)}}
    )
    mix = to_pandas(mix_sources(docs, tempered_weights(docs), 4).filter("selected"))
    assert mix.source.nunique() == 102 and len(mix) > 4300 / 1.5
    assert sorted(mix.position) == list(range(len(mix)))


@pytest.mark.parametrize("rare", [60, 70])
def test_rare_source_is_retained_with_weight_capped_at_boost_limit(spark, rare):
    docs = sources(spark, {"rare": rare, **{f"large{i}": 10_000 for i in range(20)}})
    mix = to_pandas(mix_sources(docs, tempered_weights(docs), 4).filter("selected"))
    assert (mix.source == "rare").sum() == rare
    assert mix.groupby("source").target_weight.first()["rare"] == pytest.approx(
        1.5 * rare / (200_000 + rare)
    )
    assert len(mix) > 200_000 / 1.5


def test_converts_weights_to_integer_shares():
    assert to_integer_shares({"a": 0.5, "b": 0.3, "c": 0.2, "d": 0}) == {
        "a": 5,
        "b": 3,
        "c": 2,
    }
    assert to_integer_shares({"a": math.pi, "b": 1e-9}) == {"a": 10_000, "b": 1}
    with pytest.raises(ValueError, match="not negative"):
        to_integer_shares({"a": -1})


def test_edge_case_rows_get_unique_positions(added_to_awkward, awkward):
    rows = added_to_awkward(
        lambda docs: mix_sources(docs, tempered_weights(docs)), "position"
    )
    assert len({row.position for row in rows}) == len(rows)
    all_source_weights = {"web": 3, "books": 2, None: 2}
    assert collect_sorted_rows(
        select_mix(awkward, all_source_weights)
    ) == collect_sorted_rows(awkward)
