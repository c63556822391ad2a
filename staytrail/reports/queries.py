"""Predefined report queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from staytrail.defaults import CALENDAR_YEAR, FLAGSHIP_HOTEL
from staytrail.features.datasets import CONVERSION, first_room_choices
from staytrail.names import (
    CART,
    CONVERSION_EVENTS,
    FACT_TABLES,
    NO_AVAILABILITY,
    PURCHASE,
    REFUND,
)
from staytrail.reports import audience, funnel, hotels, seasonality
from staytrail.sources.folder import read_aliases, read_events, read_hosts
from staytrail.tables.bookings import booking_facts, select_fact_table
from staytrail.tables.events import filter_identified_events
from staytrail.tables.hotels import resolve_hotel_aliases
from staytrail.tables.parameters import profile_wide_events
from staytrail.tables.users import converted, user_table


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile row counts, column types and non-null counts of the raw events, enriched events and user table."""
    events = read_events(spark, folder)
    return audience.profile_event_log(events, user_table(events))


def events_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count events for the top ten countries, grouping the rest into one bucket."""
    return audience.events_by_country(read_events(spark, folder))


def event_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by name, ranked by descending frequency."""
    return audience.event_name_counts(read_events(spark, folder))


def approx_daily_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visitors, key-event visitors and converters per day."""
    return audience.approximate_daily_audience(read_events(spark, folder))


def audience_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute visitor count and mean event count for the top countries and brands."""
    return audience.audience_by_bucket(_build_users(spark, folder, "country", "brand"))


def purchasers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of purchasers and their mean days since first touch per country."""
    return audience.purchasers_by_country(_build_users(spark, folder, "country"))


def country_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute visitor count, mean event count and conversion rate per country."""
    return audience.country_conversion(_build_users(spark, folder, "country"))


def user_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics for the activity metrics, by purchase flag and by device category."""
    return audience.activity_box_stats(_build_users(spark, folder, "device_category"))


def approx_user_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quartiles of the activity metrics, by purchase flag and by device category."""
    return audience.approximate_activity_quartiles(
        _build_users(spark, folder, "device_category")
    )


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count events at the four steps from page view to purchase, with each step's ratio to the previous one."""
    return funnel.overall_funnel(read_events(spark, folder))


def hotel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the booking funnel per hotel."""
    return funnel.funnel_by_hotel(
        read_events(spark, folder),
        read_hosts(spark, folder),
        read_aliases(spark, folder),
    )


def hotel_nightly_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean nightly price per hotel."""
    return hotels.nightly_prices(_build_hotel_facts(spark, folder, PURCHASE))


def purchases_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hotels by purchase count."""
    return hotels.purchases_by_hotel(_build_hotel_facts(spark, folder, PURCHASE))


def purchases_outside_flagship(
    spark: SparkSession, folder: str, flagship: str = FLAGSHIP_HOTEL
) -> DataFrame:
    """Return purchases with their nightly price, excluding the flagship hotel."""
    return hotels.purchases_excluding_hotel(
        _build_hotel_facts(spark, folder, PURCHASE), flagship
    )


def smaller_hotel_ranking(
    spark: SparkSession, folder: str, flagship: str = FLAGSHIP_HOTEL
) -> DataFrame:
    """Rank hotels by purchase count, excluding the flagship hotel."""
    return hotels.purchases_by_hotel(
        purchases_outside_flagship(spark, folder, flagship)
    )


def cart_completion_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cart completion rate and mean lead time per hotel, among visitors who selected a room."""
    return hotels.cart_completion_by_hotel(
        first_room_choices(_build_hotel_facts(spark, folder, *CONVERSION_EVENTS))
    )


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases, carts and failed searches by check-in month."""
    return seasonality.monthly_counts(booking_facts(read_events(spark, folder)))


def daily_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the purchased stays that cover each calendar day."""
    return seasonality.daily_bookings(
        booking_facts(read_events(spark, folder), kinds=[PURCHASE])
    )


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count carts and failed searches per requested stay day."""
    return seasonality.daily_demand(
        booking_facts(read_events(spark, folder), kinds=[CART, NO_AVAILABILITY])
    )


def calendar_grid(
    spark: SparkSession, folder: str, year: int = CALENDAR_YEAR
) -> DataFrame:
    """Return one year of daily booking, cart and failed search counts, laid out for monthly calendar heat maps."""
    return seasonality.calendar_grid(booking_facts(read_events(spark, folder)), year)


def hotel_unmet_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compare failed searches with bookings and carts per hotel and day to identify room shortages."""
    return seasonality.unmet_demand(_build_hotel_facts(spark, folder, *FACT_TABLES))


def _build_users(spark: SparkSession, folder: str, *attributes: str) -> DataFrame:
    return user_table(read_events(spark, folder), attributes)


def _build_hotel_facts(spark: SparkSession, folder: str, *fact_types: str) -> DataFrame:
    facts = booking_facts(
        read_events(spark, folder), read_hosts(spark, folder), fact_types
    )
    return resolve_hotel_aliases(facts, read_aliases(spark, folder))
