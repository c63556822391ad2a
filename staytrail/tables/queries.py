"""Query entry points that build the derived tables from a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staytrail.defaults import AS_OF
from staytrail.names import CART, NO_AVAILABILITY, PURCHASE
from staytrail.sources.folder import read_events, read_hosts, read_stored_tables
from staytrail.tables import bookings, events, parameters, users


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every event with timestamps, location, device and per-user activity counters."""
    return events.enrich(read_events(spark, folder))


def order_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Number all events in chronological order."""
    return events.in_time_order(read_events(spark, folder))


def earliest_events(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the earliest ``count`` events with their location and device, as a preview of the log."""
    return events.get_earliest_events(read_events(spark, folder), count)


def last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest event for each user."""
    return events.get_last_event_per_user(read_events(spark, folder))


def impute_mean_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return booking events, imputing missing time since first touch with the mean for each event name."""
    return events.impute_durations(read_events(spark, folder))


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the full event log to one row per user."""
    return users.user_table(read_events(spark, folder))


def build_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of purchases that have a value, with hotel, room, stay dates, nights and lead time."""
    return _build_fact_table(spark, folder, PURCHASE)


def build_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of rooms added to a cart, parsing stay dates from mixed formats."""
    return _build_fact_table(spark, folder, CART)


def build_no_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of searches that returned no available rooms."""
    return _build_fact_table(spark, folder, NO_AVAILABILITY)


def _build_fact_table(spark: SparkSession, folder: str, fact_type: str) -> DataFrame:
    facts = bookings.booking_facts(
        read_events(spark, folder), read_hosts(spark, folder), [fact_type]
    )
    return bookings.select_fact_table(facts, fact_type)


def build_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Return refunds with all their parameters and the booked room, for cancellation analysis."""
    return bookings.refund_details(read_events(spark, folder))


def facts_with_users(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored purchases and carts and join them with user profiles."""
    tables = read_stored_tables(spark, folder, "purchases", "carts", "users")
    facts = tables["purchases"].unionByName(tables["carts"], allowMissingColumns=True)
    return bookings.with_user_profiles(facts, tables["users"])


def parse_event_params(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per event and parameter key, with its cleaned text."""
    return parameters.explode_parameters(read_events(spark, folder))


def widen_event_params(spark: SparkSession, folder: str) -> DataFrame:
    """Return every event with the five booking parameters and its page host as columns."""
    return parameters.booking_parameter_columns(read_events(spark, folder))
