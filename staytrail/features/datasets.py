"""Labelled training datasets with one row per visitor."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from staytrail.features.encoding import FeatureSet
from staytrail.names import (
    ACTIVITY_COUNTERS,
    ACTIVITY_METRICS,
    CONVERSION_EVENTS,
    NO_AVAILABILITY,
    PURCHASE,
    REFUND,
    USER,
)
from staytrail.operators.joins import LookupTable, KeyedTable
from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import nulls_last_sort_key
from staytrail.tables.bookings import booking_facts
from staytrail.tables.hotels import resolve_hotel_aliases
from staytrail.tables.users import converted, user_table

CONVERSION = "conversion"

CONVERSION_FEATURES = FeatureSet(
    categories=("country", "device_category", "brand"),
    numbers=(NO_AVAILABILITY, REFUND, *ACTIVITY_METRICS),
)

CART_FEATURES = FeatureSet(
    categories=("hotel_name", "room_code", "room_occupancy", "country", "brand"),
    numbers=(
        "total_nights",
        "days_to_check_in",
        "seconds_since_first_touch",
        *ACTIVITY_COUNTERS,
    ),
)

# Attributes of a visitor's room choice. Also used, in this order, as tiebreakers for choices with the same timestamp.
_ROOM_CHOICE_COLUMNS = (
    "hotel_name",
    "room_code",
    "room_occupancy",
    "total_nights",
    "days_to_check_in",
    "seconds_since_first_touch",
)


def label_visitors(
    events: DataFrame, categories: Sequence[str] = CONVERSION_FEATURES.categories
) -> DataFrame:
    """Return each visitor's ``conversion`` label and ``CONVERSION_FEATURES``, optionally with fewer ``categories``.

    The features cover all of a visitor's events, even after conversion. This target leakage inflates hold-out metrics.
    """
    return label_users(user_table(events, categories), categories)


def label_users(
    users: DataFrame, categories: Sequence[str] = CONVERSION_FEATURES.categories
) -> DataFrame:
    """Build the same dataset as ``label_visitors`` from an existing user table."""
    return users.select(
        USER,
        converted().cast("int").alias(CONVERSION),
        *categories,
        *[col(flag).cast("int") for flag in (NO_AVAILABILITY, REFUND)],
        *ACTIVITY_METRICS,
    )


def first_room_choices(facts: DataFrame) -> DataFrame:
    """Return each visitor's earliest purchase, falling back to their earliest cart, with a ``purchase`` label."""
    flagged = facts.withColumn("abandoned", col("fact") != PURCHASE)
    earliest = flagged.groupBy(USER).agg(
        F.min(
            nulls_last_sort_key("abandoned", "event_ts_us", *_ROOM_CHOICE_COLUMNS)
        ).alias("choice")
    )
    label = (~col("choice.abandoned")).cast("int")
    return earliest.select(
        USER,
        label.alias(PURCHASE),
        *[f"choice.{name}" for name in _ROOM_CHOICE_COLUMNS],
    )


def label_room_choices(
    events: DataFrame, hosts: LookupTable, aliases: LookupTable
) -> DataFrame:
    """Return the ``CART_FEATURES`` and ``purchase`` label for every visitor who chose a room."""
    facts = resolve_hotel_aliases(
        booking_facts(events, hosts, CONVERSION_EVENTS), aliases
    )
    choices = materialize(first_room_choices(facts))
    profiles = user_table(
        KeyedTable(choices.select(USER), [USER]).keep(events), ["country", "brand"]
    )
    dataset = choices.join(
        profiles.select(USER, "country", "brand", *ACTIVITY_COUNTERS), USER
    )
    return dataset.select(
        USER, PURCHASE, *CART_FEATURES.categories, *CART_FEATURES.numbers
    )


def class_sizes(dataset: DataFrame, label: str) -> dict[int, int]:
    """Count the rows with label 0 and with label 1."""
    return dict(
        enumerate(
            dataset.agg(count_if(col(label) == 0), count_if(col(label) == 1)).first()
        )
    )


def value_by_class(label: str, values: Mapping[int, object]) -> Column:
    """Map each row's class label to its entry in ``values``."""
    return when(col(label) == 1, values[1]).otherwise(values[0])


def balancing_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Compute class weights that give each class half of the total weight."""
    return {
        label: sum(sizes.values()) / (2 * size) if size else 0.0
        for label, size in sizes.items()
    }


def with_class_weights(dataset: DataFrame, label: str) -> DataFrame:
    """Add a ``class_weight`` column that balances the classes."""
    return dataset.withColumn(
        "class_weight",
        value_by_class(label, balancing_weights(class_sizes(dataset, label))),
    )
