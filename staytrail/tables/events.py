"""Event-level transformations of the raw log: timestamps, location, device and user activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from staytrail.functions.dates import seconds_between, to_millisecond_timestamp
from staytrail.functions.envelope import leading_fields
from staytrail.functions.reuse import built_once
from staytrail.names import FACT_TABLES, USER
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import nulls_last_sort_key, with_row_number

# Source record column and field index for each user attribute.
USER_ATTRIBUTES = {
    "city": ("geo", 0),
    "country": ("geo", 1),
    "device_category": ("device", 0),
    "brand": ("device", 1),
}

# Maps each counter column to the event name it counts.
_COUNTER_EVENTS = {
    "num_views": "page_view",
    "num_clicks": "click",
    "num_engagement": "user_engagement",
    "num_scrolls": "scroll",
}

# Event names excluded from num_events. All other events are counted, including those with a null name.
_NON_ACTIVITY_EVENTS = ("no_availability", "purchase", "refund", "views", "add_to_cart")


def filter_identified_events(events: DataFrame, *event_names: str) -> DataFrame:
    """Filter to events with a non-null user ID, optionally requiring an exact match on one of ``event_names``."""
    identified_df = events.filter(isnotnull(USER))
    return (
        identified_df.filter(col("event_name").isin(*event_names))
        if event_names
        else identified_df
    )


def event_ts_us() -> Column:
    """Return the raw epoch timestamp, aliased to its column name in derived tables."""
    return col("event_timestamp").alias("event_ts_us")


def seconds_since_first_touch() -> Column:
    """Return the seconds from the user's first visit to the event, or 0 if either timestamp is missing."""
    return coalesce(_known_duration(), lit(0.0)).alias("seconds_since_first_touch")


@built_once
def _known_duration() -> Column:
    return seconds_between(col("user_first_touch_timestamp"), col("event_timestamp"))


@built_once
def activity_counters() -> dict[str, Column]:
    """Return aggregate expressions that count views, clicks, engagement, scrolls and overall activity."""
    event_name = col("event_name")
    counters = {
        counter: count_if(event_name == target_event)
        for counter, target_event in _COUNTER_EVENTS.items()
    }
    return {
        **counters,
        "num_events": count_if(
            event_name.isNull() | ~event_name.isin(*_NON_ACTIVITY_EVENTS)
        ),
    }


def attribute_source_columns(attributes: Sequence[str]) -> list[str]:
    """Return the names of the raw columns that contain the given attributes."""
    return sorted({USER_ATTRIBUTES[attr][0] for attr in attributes})


@built_once
def trait_fields(record: str) -> Column:
    """Parse the fields of ``geo`` or ``device``. Return null if the record is malformed or lacks either attribute."""
    return leading_fields(col(record), 2)


def with_user_attributes(
    events: DataFrame, attributes: Sequence[str] = tuple(USER_ATTRIBUTES)
) -> DataFrame:
    """Replace the ``geo`` and ``device`` records with the raw values of the given attributes."""
    source_cols = attribute_source_columns(attributes)
    parsed_df = events.withColumns(
        {f"_{record}": trait_fields(record) for record in source_cols}
    )
    attr_cols = [
        col(f"_{USER_ATTRIBUTES[attr][0]}")[USER_ATTRIBUTES[attr][1]].alias(attr)
        for attr in attributes
    ]
    return parsed_df.select(*events.drop(*source_cols).columns, *attr_cols)


def enrich(events: DataFrame) -> DataFrame:
    """Enrich events with timestamps, attributes and per-user counters. Counters are null if the user ID is null.

    The counters are aggregated and joined back to avoid skew: a window would send all of a user's events to one task.
    """
    counters = (
        filter_identified_events(events)
        .groupBy(USER)
        .agg(*[expr.alias(name) for name, expr in activity_counters().items()])
    )
    enriched_df = with_user_attributes(events).select(
        USER,
        "event_name",
        "event_date",
        event_ts_us(),
        to_millisecond_timestamp(col("event_timestamp")).alias("event_time"),
        to_millisecond_timestamp(col("user_first_touch_timestamp")).alias(
            "first_touch_time"
        ),
        seconds_since_first_touch(),
        *USER_ATTRIBUTES,
    )
    return KeyedTable(materialize(counters), [USER]).attach(enriched_df)


def in_time_order(events: DataFrame) -> DataFrame:
    """Assign 1-based row numbers ordered by timestamp, user ID and event name, each with nulls last."""
    df = events.select(event_ts_us(), USER, "event_name")
    numbered_df = with_row_number(
        df, [asc_nulls_last(name) for name in df.columns], "event_position"
    )
    return numbered_df.select("event_position", *df.columns)


def get_earliest_events(events: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` events as ordered by ``in_time_order``, parsing attributes only for those rows."""
    df = events.select(event_ts_us(), USER, "event_name", "geo", "device")
    # Materialize before parsing so the limit runs as a top-k per task instead of a global sort.
    earliest_df = materialize(
        df.orderBy(*[asc_nulls_last(name) for name in df.columns]).limit(count)
    )
    return with_user_attributes(earliest_df)


def get_last_event_per_user(events: DataFrame) -> DataFrame:
    """Return each user's latest named event. Null timestamps count as latest, and the greatest name breaks ties."""
    last_event = F.max(
        when(
            isnotnull("event_name"),
            nulls_last_sort_key("event_timestamp", "event_name"),
        )
    )
    return (
        filter_identified_events(events)
        .groupBy(USER)
        .agg(
            last_event["event_name"].alias("last_event_name"),
            last_event["event_timestamp"].alias("event_ts_us"),
        )
    )


def impute_durations(
    events: DataFrame, event_names: Sequence[str] = tuple(FACT_TABLES)
) -> DataFrame:
    """Filter to ``event_names`` and impute missing time since first touch with the mean for each event name."""
    df = filter_identified_events(events, *event_names).select(
        USER, "event_name", event_ts_us(), _known_duration().alias("known")
    )
    mean_durations = df.groupBy("event_name").agg(avg("known").alias("mean"))
    return df.join(broadcast(mean_durations), "event_name").select(
        USER,
        "event_name",
        "event_ts_us",
        coalesce("known", "mean").alias("seconds_since_first_touch"),
        isnull("known").alias("imputed"),
    )
