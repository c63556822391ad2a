"""Validation rules that a raw event must pass to be fully parsed by the table jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    exists,
    isnotnull,
    isnull,
    size,
    when,
)

from staytrail.functions.dates import COMPACT_DATE, ISO_DATE, parse_date
from staytrail.functions.text import parse_amount
from staytrail.names import NO_AVAILABILITY, PURCHASE, USER
from staytrail.operators.lineage import with_columns_once
from staytrail.tables.bookings import first_room, room_field, stay_text
from staytrail.tables.events import trait_fields
from staytrail.tables.parameters import parameters

RULES = (
    "missing_user",
    "bad_geo",
    "bad_params",
    "bad_event_date",
    "bad_value",
    "bad_stay_date",
)


def with_failed_rules(events: DataFrame) -> DataFrame:
    """Add a ``failed_rules`` array column listing every rule the event violates."""
    event_name = col("event_name")
    value = room_field("value_text")
    stay_dates = array(stay_text("check_in_text"), stay_text("check_out_text"))
    violations = {
        "missing_user": isnull(USER),
        "bad_geo": trait_fields("geo").isNull(),
        "bad_params": isnull("parameters"),
        "bad_event_date": isnotnull("event_date")
        & parse_date(col("event_date"), COMPACT_DATE).isNull(),
        "bad_value": value.isNotNull() & parse_amount(value).isNull(),
        "bad_stay_date": event_name.isin(PURCHASE, NO_AVAILABILITY)
        & exists(
            stay_dates,
            lambda text: text.isNotNull() & parse_date(text, ISO_DATE).isNull(),
        ),
    }
    failed_rules = array_compact(
        array(*[when(violations[rule], rule) for rule in RULES])
    )
    parsed_df = with_columns_once(
        events, room=when(event_name == PURCHASE, first_room()), parameters=parameters()
    )
    return parsed_df.select(*events.columns, failed_rules.alias("failed_rules"))


def count_rule_violations(validated_df: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, at least one rule (``rejected``) and no rules (``accepted``)."""
    return validated_df.agg(
        *[count_if(array_contains("failed_rules", rule)).alias(rule) for rule in RULES],
        count_if(size("failed_rules") > 0).alias("rejected"),
        count_if(size("failed_rules") == 0).alias("accepted"),
    ).unpivot([], None, "rule", "row_count")
