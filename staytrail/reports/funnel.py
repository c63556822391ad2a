"""Booking funnel reports. They count events, not visitors, so the order of a visitor's events is ignored."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    try_divide,
)

from staytrail.functions.dates import utc_day
from staytrail.names import FUNNEL_STEPS
from staytrail.operators.joins import LookupTable
from staytrail.operators.lineage import with_columns_once
from staytrail.tables.hotels import (
    resolve_hotel_aliases,
    fill_unknown_hotel,
    with_hotel,
)
from staytrail.tables.parameters import parameters

_DAILY_COUNTS = ("page_views", "item_list_views", "carts", "purchases")
_DAILY_SHARES = ("list_share", "cart_share", "purchase_share")


def overall_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Return one row per funnel step with its event count and its ratio to the previous step."""
    return _build_funnel(_filter_funnel_events(events, steps), [], steps)


def funnel_by_hotel(
    events: DataFrame,
    hosts: LookupTable,
    aliases: LookupTable,
    steps: Sequence[str] = FUNNEL_STEPS,
) -> DataFrame:
    """Compute the funnel per hotel. Events whose hotel cannot be resolved are grouped under ``Unknown``."""
    parsed_events = with_columns_once(
        _filter_funnel_events(events, steps), parameters=parameters()
    )
    hotel_events = fill_unknown_hotel(
        resolve_hotel_aliases(with_hotel(parsed_events, hosts), aliases)
    )
    return _build_funnel(hotel_events, ["hotel_name"], steps)


def funnel_by_day(events: DataFrame) -> DataFrame:
    """Return one row per UTC day with four step counts and three step-to-step ratios. Also supports streaming input."""
    counts = [
        count.alias(name)
        for count, name in zip(_step_counts(FUNNEL_STEPS), _DAILY_COUNTS, strict=True)
    ]
    shares = [
        try_divide(step, previous_step)
        for previous_step, step in pairwise(_DAILY_COUNTS)
    ]
    return (
        _filter_funnel_events(events, FUNNEL_STEPS)
        .filter(isnotnull("event_timestamp"))
        .groupBy(utc_day(col("event_timestamp")).alias("event_day"))
        .agg(*counts)
        .withColumns(dict(zip(_DAILY_SHARES, shares, strict=True)))
    )


def _filter_funnel_events(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    return events.filter(col("event_name").isin(*steps))


def _step_counts(steps: Sequence[str]) -> list[Column]:
    return [count_if(col("event_name") == step) for step in steps]


def _build_funnel(
    events: DataFrame, group_cols: Sequence[str], steps: Sequence[str]
) -> DataFrame:
    step_index, counts = col("at"), col("counts")
    return (
        events.groupBy(*group_cols)
        .agg(array(*_step_counts(steps)).alias("counts"))
        .select("*", posexplode(counts).alias("at", "events"))
        .select(
            *group_cols,
            (step_index + 1).alias("step_no"),
            lit(list(steps))[step_index].alias("step"),
            "events",
            try_divide("events", get(counts, step_index - 1)).alias(
                "share_of_previous"
            ),
        )
    )
