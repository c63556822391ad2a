"""Aggregate events to one row per user: most frequent location and device, event flags, counters and active date range.

The rollup uses *partial aggregates*: one row per user, attribute (``trait``) and value, with its event count. Every
step is a plain aggregation with fixed-size state that Spark combines map-side before the shuffle, so a user with a
third of all events, or millions of distinct cities, does not overload any task. Partial aggregates can be merged across
batches, which lets the streaming job maintain the same table incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from staytrail import schemas
from staytrail.functions.dates import COMPACT_DATE, parse_date
from staytrail.functions.reuse import built_once
from staytrail.functions.text import is_blank
from staytrail.names import (
    ACTIVITY_COUNTERS,
    CART,
    NO_AVAILABILITY,
    PURCHASE,
    REFUND,
    UNKNOWN,
    USER,
)
from staytrail.operators.ordering import nulls_last_sort_key
from staytrail.tables.events import (
    USER_ATTRIBUTES,
    activity_counters,
    filter_identified_events,
    seconds_since_first_touch,
    attribute_source_columns,
    with_user_attributes,
)

# The local event date is aggregated as an attribute to derive the first and last active dates.
ALL_ATTRIBUTES = (*USER_ATTRIBUTES, "event_date")

_FLAGS = (PURCHASE, NO_AVAILABILITY, REFUND, CART)

# The function used to merge each measure across partial aggregates.
_MEASURES = {
    "events_seen": F.sum,
    "first_ts": F.min,
    "seconds_since_first_touch": F.max,
    **dict.fromkeys(_FLAGS, bool_or),
    **dict.fromkeys(ACTIVITY_COUNTERS, F.sum),
}


def converted() -> Column:
    """Return whether the user made a purchase or added a room to a cart."""
    return col(PURCHASE) | col(CART)


def user_table(events: DataFrame, traits: Sequence[str] = ALL_ATTRIBUTES) -> DataFrame:
    """Build the user table. Attributes not listed in ``traits`` are neither computed nor returned."""
    if traits:
        users = finalize_user_aggregates(tally_events(events, traits), traits)
    else:
        users = filter_identified_events(events).groupBy(USER).agg(*_event_measures())
    return users.select(
        *[name for name in schemas.USERS.names if name in users.columns]
    )


def tally_events(
    events: DataFrame, traits: Sequence[str] = ALL_ATTRIBUTES
) -> DataFrame:
    """Compute partial aggregates per user, attribute and value."""
    nested_attrs = [attr for attr in traits if attr in USER_ATTRIBUTES]
    flat_attrs = [attr for attr in traits if attr not in USER_ATTRIBUTES]
    # Events in a visit share the same JSON records. Group by the raw strings first to parse them once per visit.
    visits = (
        filter_identified_events(events)
        .groupBy(USER, *attribute_source_columns(nested_attrs), *flat_attrs)
        .agg(*_event_measures())
    )
    return merge_partial_aggregates(
        with_user_attributes(visits, nested_attrs).select(
            "*", _explode_attributes(*traits)
        )
    )


def merge_partial_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates that share the same user, attribute and value."""
    return partial_aggs.groupBy(USER, "trait", "value").agg(*_merged_measures())


def finalize_user_aggregates(
    partial_aggs: DataFrame, traits: Sequence[str] = ALL_ATTRIBUTES
) -> DataFrame:
    """Roll up merged partial aggregates into the user table columns and ``events_seen``."""
    attr_cols = [column for attr in traits for column in _aggregate_attribute(attr)]
    return (
        partial_aggs.groupBy(USER)
        .agg(*attr_cols, *_visitor_measures(traits[0]))
        .drop("first_ts")
    )


@built_once
def _event_measures() -> list[Column]:
    return [
        count("*").alias("events_seen"),
        F.min("event_timestamp").alias("first_ts"),
        F.max(seconds_since_first_touch()).alias("seconds_since_first_touch"),
        *[bool_or(col("event_name").eqNullSafe(flag)).alias(flag) for flag in _FLAGS],
        *[activity_counters()[name].alias(name) for name in ACTIVITY_COUNTERS],
    ]


@built_once
def _merged_measures() -> list[Column]:
    return [merge_fn(name).alias(name) for name, merge_fn in _MEASURES.items()]


@built_once
def _visitor_measures(trait: str) -> list[Column]:
    # Each attribute's partial aggregates cover every event exactly once, so use only one to avoid double counting.
    matches_attr = col("trait") == trait
    return [
        merge_fn(when(matches_attr, col(name))).alias(name)
        for name, merge_fn in _MEASURES.items()
    ]


@built_once
def _explode_attributes(*traits: str) -> Column:
    structs = [
        struct(lit(attr).alias("trait"), _attribute_grouping_value(attr).alias("value"))
        for attr in traits
    ]
    return inline(array(*structs))


def _attribute_grouping_value(trait: str) -> Column:
    value = col(trait)
    if trait == "brand":
        return coalesce(value, lit(UNKNOWN))
    if trait == "device_category":
        return when(value == "None", UNKNOWN).otherwise(value)
    return value


@built_once
def _aggregate_attribute(trait: str) -> list[Column]:
    value = col("value")
    has_value = (col("trait") == trait) & value.isNotNull()
    if trait == "event_date":
        return [
            parse_date(F.min(when(has_value, value)), COMPACT_DATE).alias(
                "first_event_date"
            ),
            parse_date(F.max(when(has_value, value)), COMPACT_DATE).alias(
                "last_event_date"
            ),
        ]
    most_frequent = F.min(when(has_value, struct(-col("events_seen"), value)))["value"]
    if trait == "city":
        earliest = F.min(
            when(has_value & (value != ""), nulls_last_sort_key("first_ts", "value"))
        )["value"]
        most_frequent = when(is_blank(most_frequent), earliest).otherwise(most_frequent)
    return [coalesce(most_frequent, lit(UNKNOWN)).alias(trait)]
