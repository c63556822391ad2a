"""Tests for reports against hand-computed results, and for the error bounds of approximate aggregations."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from staytrail.names import FUNNEL_STEPS
from staytrail.reports import audience, funnel, hotels, queries, seasonality
from staytrail.tables.bookings import booking_facts
from staytrail.tables.hotels import resolve_hotel_aliases
from staytrail.tables.queries import build_users
from tests.builders import (
    make_lookup_table,
    make_event,
    make_events_df,
    items,
    make_params,
    room,
    search,
)
from tests.checks import collect_sorted_rows, to_pandas


@pytest.mark.parametrize(
    ("counts", "shares"),
    [([10, 5, 2, 1], [None, 0.5, 0.4, 0.5]), ([1, 0, 1, 2], [None, 0.0, None, 2.0])],
)
def test_funnel_conversion_rate_is_relative_to_previous_step(spark, counts, shares):
    events_df = make_events_df(
        spark,
        [
            make_event(None, step)
            for step, count in zip(FUNNEL_STEPS, counts)
            for _ in range(count)
        ],
    )
    assert collect_sorted_rows(funnel.overall_funnel(events_df)) == list(
        zip([1, 2, 3, 4], FUNNEL_STEPS, counts, shares)
    )


def test_nightly_prices_are_averaged_after_single_hop_alias_resolution(spark):
    valid_stays = [("Old", "2025-03-11", "100"), ("Old", "2025-03-20", "3000")]
    stays = [*valid_stays, ("Old", "2025-03-10", "5"), ("Mid", None, "5")]
    events = [
        make_event(
            name="purchase",
            event_params=make_params(hotelName=hotel),
            items=items(room("2025-03-10", check_out, value)),
        )
        for hotel, check_out, value in stays
    ]
    purchases_df = booking_facts(
        make_events_df(spark, events), make_lookup_table(spark, {})
    )
    resolved_df = resolve_hotel_aliases(
        purchases_df, make_lookup_table(spark, {"Old": "Mid", "Mid": "New"})
    )
    assert collect_sorted_rows(hotels.nightly_prices(resolved_df)) == [
        ("Mid", 3, 2, 200.0),
        ("New", 1, 0, None),
    ]


def test_event_date_is_excluded_from_search_demand_but_not_bookings(spark):
    events = [
        search(event_date="20250311"),
        make_event(name="purchase", event_date="20250311"),
    ]
    facts_df = booking_facts(make_events_df(spark, events))
    assert [
        day.day for day, _ in collect_sorted_rows(seasonality.daily_bookings(facts_df))
    ] == [10, 11, 12, 13]
    assert [
        day.day for _, day, _ in collect_sorted_rows(seasonality.daily_demand(facts_df))
    ] == [10, 12, 13]


def test_calendar_grid_covers_every_day_of_leap_year(spark):
    facts_df = booking_facts(
        make_events_df(spark, [search(check_in="2023-12-30", check_out="2024-01-02")])
    )
    grid = seasonality.calendar_grid(facts_df, 2024).collect()
    assert len(grid) == 3 * 366
    assert sum(cell.stay_count for cell in grid) == 2
    assert {
        (cell.week_row, cell.weekday)
        for cell in grid
        if cell.stay_day == date(2024, 9, 30)
    } == {(5, 0)}


def test_audience_estimates_are_within_tolerance_and_ignore_duplicates_and_partitioning(
    spark,
):
    events_df = spark.range(200_000, numPartitions=3).select(
        col("id").cast("string").alias("user_pseudo_id"),
        when(col("id") < 40, "refund").otherwise("page_view").alias("event_name"),
        lit(0).cast("long").alias("event_timestamp"),
    )
    row = audience.approximate_daily_audience(events_df).first()
    assert (row.event_day, row.events, row.key_event_visitors, row.converters) == (
        date(1970, 1, 1),
        200_000,
        40,
        0,
    )
    assert row.visitors == pytest.approx(200_000, rel=0.03)
    for variant_df in (
        events_df.union(events_df).repartition(5),
        events_df.coalesce(1),
    ):
        assert (
            audience.approximate_daily_audience(variant_df).first().visitors
            == row.visitors
        )


def test_approx_user_quartiles_are_within_one_percent_rank_error(spark, sample_folder):
    users = to_pandas(
        build_users(spark, sample_folder).withColumn(
            "purchase", col("purchase").cast("string")
        )
    )
    estimates = queries.approx_user_quartiles(spark, sample_folder).collect()
    assert len(estimates) == 5 * (2 + users.device_category.nunique())
    for row in estimates:
        values = users[users[row.group_by] == row.group_value][row.metric]
        assert (row.visitors, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1
