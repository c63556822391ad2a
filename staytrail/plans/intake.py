"""Raw event ingestion: land the log in daily partitions and quarantine invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    size,
    when,
)

from staytrail.functions.dates import utc_day
from staytrail.names import USER
from staytrail.sources.store import Snapshot, TableStore
from staytrail.tables.cohorts import EVENT_DAY
from staytrail.tables.validation import RULES, count_rule_violations, with_failed_rules

LANDED_EVENTS = "events"
CHECKED_EVENTS = "checked_events"

_JSON_COLUMNS = ("event_params", "device", "geo", "items")

# Anonymous traffic is expected, so it is quarantined without failing strict validation.
_STRICT_RULES = tuple(rule for rule in RULES if rule != "missing_user")


class EventValidationError(ValueError):
    """Raised when strict validation finds rows that the table jobs cannot process."""


def land_events(store: TableStore, events: DataFrame) -> DataFrame:
    """Write events unchanged, partitioned by UTC day, and return the full landed table.

    Only the partitions present in ``events`` are overwritten. Events without a timestamp go to partition ``unknown``.
    """
    day = coalesce(utc_day(col("event_timestamp")).cast("string"), lit("unknown"))
    with store.publication() as draft:
        draft.replace_partitions(
            LANDED_EVENTS, events.withColumn(EVENT_DAY, day), EVENT_DAY
        )
    return draft.read(LANDED_EVENTS)


def summarize_landed_days(landed_events: DataFrame) -> DataFrame:
    """Return the daily row count, distinct visitors, timestamp range and JSON length for source reconciliation."""
    json_chars = sum(
        coalesce(length(name), lit(0)).cast("long") for name in _JSON_COLUMNS
    )
    return landed_events.groupBy(EVENT_DAY).agg(
        count("*").alias("row_count"),
        count_distinct(USER).alias("visitors"),
        F.min("event_timestamp").alias("first_ts_us"),
        F.max("event_timestamp").alias("last_ts_us"),
        F.sum(json_chars).alias("json_chars"),
    )


def validate_and_quarantine_events(
    store: TableStore, events: DataFrame, strict: bool = False
) -> Snapshot:
    """Partition events into accepted and quarantined in one pass. Nothing is published if strict validation fails."""
    status = when(size("failed_rules") == 0, "accepted").otherwise("quarantined")
    with store.publication() as draft:
        draft.replace(
            CHECKED_EVENTS,
            with_failed_rules(events).withColumn("verdict", status),
            partition_by="verdict",
        )
        if strict:
            counts = count_rule_violations(read_quarantined_events(draft))
            violations = dict(
                counts.filter(
                    col("rule").isin(*_STRICT_RULES) & (col("row_count") > 0)
                ).collect()
            )
            if violations:
                raise EventValidationError(f"Rows by broken rule: {violations}")
    return draft


def read_accepted_events(snapshot: Snapshot) -> DataFrame:
    """Return the events that passed validation, unchanged."""
    return (
        snapshot.read(CHECKED_EVENTS)
        .filter(col("verdict") == "accepted")
        .drop("verdict", "failed_rules")
    )


def read_quarantined_events(snapshot: Snapshot) -> DataFrame:
    """Return the events that failed validation, with their ``failed_rules``."""
    return (
        snapshot.read(CHECKED_EVENTS)
        .filter(col("verdict") == "quarantined")
        .drop("verdict")
    )
