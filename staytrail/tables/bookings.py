"""Extract purchases, carts, failed searches and refunds from raw events without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    explode_outer,
    isnotnull,
    map_filter,
    when,
)

from staytrail import schemas
from staytrail.functions.dates import COMPACT_DATE, ISO_DATE, MIXED_DATES, parse_date
from staytrail.functions.envelope import first_record_fields
from staytrail.functions.reuse import built_once
from staytrail.functions.text import parse_amount, slot_text
from staytrail.names import (
    ACTIVITY_COUNTERS,
    CART,
    FACT_TABLES,
    NO_AVAILABILITY,
    PURCHASE,
    REFUND,
    USER,
)
from staytrail.operators.joins import LookupTable, KeyedTable
from staytrail.operators.lineage import with_columns_once
from staytrail.operators.unions import stack_tables
from staytrail.tables.events import (
    event_ts_us,
    filter_identified_events,
    seconds_since_first_touch,
)
from staytrail.tables.hotels import with_hotel
from staytrail.tables.parameters import EVENT_COLUMNS, booking_parameter, parameters

# The position of each booking field in a room record.
ROOM_FIELDS = {
    "room_code": 0,
    "room_name": 1,
    "room_occupancy": 5,
    "check_in_text": 6,
    "check_out_text": 7,
    "value_text": 9,
}

# Columns of the combined DataFrame of all fact types. ``fact`` is the event name.
FACT_COLUMNS = (
    "fact",
    *[name for name in schemas.PURCHASES.names if name != "event_name"],
)


@built_once
def first_room() -> Column:
    """Return the fields of the event's first room, or null if any of the ``ROOM_FIELDS`` is missing."""
    return first_record_fields(col("items"), count=max(ROOM_FIELDS.values()) + 1)


def room_field(name: str) -> Column:
    """Extract one of the ``ROOM_FIELDS`` from the ``room`` column."""
    return col("room")[ROOM_FIELDS[name]]


def stay_text(name: str) -> Column:
    """Return a stay date or occupancy string. Failed searches have no ``room``, so they use ``parameters``."""
    return when(
        col("event_name") == NO_AVAILABILITY, booking_parameter(name)
    ).otherwise(room_field(name))


def booking_facts(
    events: DataFrame,
    hosts: LookupTable | None = None,
    kinds: Sequence[str] = tuple(FACT_TABLES),
    cart_date_formats: Sequence[str] = MIXED_DATES,
) -> DataFrame:
    """Extract the given fact types in a single pass over the events, returning the ``FACT_COLUMNS``.

    Only purchases without a parsable value are dropped; other unparsable fields become null. Omitting ``hosts``
    excludes ``hotel_name``, which avoids parsing the parameters of purchases and carts.
    """
    event_name = col("event_name")
    parsed_df = with_columns_once(
        filter_identified_events(events, *kinds),
        room=when(
            event_name.isin([name for name in kinds if name != NO_AVAILABILITY]),
            first_room(),
        ),
        parameters=when(
            event_name.isin(
                [name for name in kinds if hosts or name == NO_AVAILABILITY]
            ),
            parameters(),
        ),
    )
    facts = (
        with_columns_once(
            with_hotel(parsed_df, hosts) if hosts else parsed_df,
            **_typed_columns(*cart_date_formats),
        )
        .filter((event_name != PURCHASE) | isnotnull("booking_value"))
        .withColumns(_derived_columns())
    )
    return facts.select(*[name for name in FACT_COLUMNS if name in facts.columns])


@built_once
def _typed_columns(*cart_date_formats: str) -> dict[str, Column]:
    def parse_stay_date(name: str) -> Column:
        cart_date = parse_date(room_field(name), *cart_date_formats)
        return when(col("event_name") == CART, cart_date).otherwise(
            parse_date(stay_text(name), ISO_DATE)
        )

    return {
        "booking_value": when(
            col("event_name") == PURCHASE, parse_amount(room_field("value_text"))
        ),
        "check_in": parse_stay_date("check_in_text"),
        "check_out": parse_stay_date("check_out_text"),
        "local_day": parse_date(col("event_date"), COMPACT_DATE),
    }


@built_once
def _derived_columns() -> dict[str, Column]:
    return {
        "fact": col("event_name"),
        "room_name": room_field("room_name"),
        "room_code": room_field("room_code"),
        "room_occupancy": stay_text("room_occupancy"),
        "seconds_since_first_touch": seconds_since_first_touch(),
        "event_date": col("local_day"),
        "total_nights": datediff("check_out", "check_in"),
        "days_to_check_in": datediff("check_in", "local_day"),
        "event_ts_us": event_ts_us(),
    }


def select_fact_table(facts: DataFrame, fact_type: str) -> DataFrame:
    """Filter to one fact type and select the columns of its stored table."""
    columns = schemas.STORED_TABLES[FACT_TABLES[fact_type]].names
    return (
        facts.filter(col("fact") == fact_type)
        .withColumnRenamed("fact", "event_name")
        .select(*columns)
    )


def split_facts(facts: DataFrame) -> dict[str, DataFrame]:
    """Return the three fact tables keyed by name. Each re-evaluates ``facts``, so materialize it first."""
    return {
        table: select_fact_table(facts, fact_type)
        for fact_type, table in FACT_TABLES.items()
    }


def union_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three fact tables, filling missing columns with null."""
    return stack_tables(
        {fact_type: tables[table] for fact_type, table in FACT_TABLES.items()}, "fact"
    ).select(*FACT_COLUMNS)


def with_user_profiles(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join each user's country, brand and activity onto the facts. Unmatched rows get nulls."""
    duration = col("seconds_since_first_touch").alias("user_seconds_since_first_touch")
    return KeyedTable(
        users.select(USER, "country", "brand", *ACTIVITY_COUNTERS, duration), [USER]
    ).attach(facts)


def refund_details(events: DataFrame) -> DataFrame:
    """Return one row per refund and parameter, with the raw room fields. Refunds without parameters keep one row."""
    refunds = with_columns_once(
        filter_identified_events(events, REFUND), room=first_room()
    )
    params = map_filter(parameters(), lambda key, _: ~key.isin(*EVENT_COLUMNS))
    return refunds.select(
        USER,
        "event_date",
        event_ts_us(),
        seconds_since_first_touch(),
        *[room_field(name).alias(name) for name in ROOM_FIELDS],
        explode_outer(params).alias("param_key", "param_text"),
    ).withColumn("param_text", slot_text(col("param_text")))
