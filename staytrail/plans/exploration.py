"""Batch job that runs the full exploratory analysis."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from staytrail.names import PURCHASE
from staytrail.operators.concurrency import run_concurrently
from staytrail.operators.joins import LookupTable
from staytrail.operators.lineage import materialize
from staytrail.operators.unions import stack_tables
from staytrail.reports import audience, funnel, hotels, seasonality
from staytrail.sources.store import Snapshot, TableStore
from staytrail.tables.bookings import booking_facts, select_fact_table
from staytrail.tables.hotels import resolve_hotel_aliases
from staytrail.tables.users import user_table


def publish_exploration_reports(
    store: TableStore,
    events: DataFrame,
    hosts: LookupTable,
    aliases: LookupTable,
    year: int,
    flagship: str,
) -> Snapshot:
    """Publish the audience, funnel, price and seasonality reports together. Users and facts are built only once."""
    users, facts = run_concurrently(
        store.spark, materialize, [user_table(events), booking_facts(events, hosts)]
    )
    purchases = resolve_hotel_aliases(select_fact_table(facts, PURCHASE), aliases)
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "table_profile": lambda: audience.profile_event_log(events, users),
        "events_by_country": lambda: audience.events_by_country(events),
        "event_name_counts": lambda: audience.event_name_counts(events),
        "conversion_funnel": lambda: funnel.overall_funnel(events),
        "audience_by_bucket": lambda: audience.audience_by_bucket(users),
        "purchasers_by_country": lambda: audience.purchasers_by_country(users),
        "user_box_stats": lambda: audience.activity_box_stats(users),
        "hotel_nightly_price": lambda: hotels.nightly_prices(purchases),
        "purchases_by_hotel": lambda: hotels.purchases_by_hotel(purchases),
        "purchases_outside_flagship": lambda: hotels.purchases_excluding_hotel(
            purchases, flagship
        ),
        "monthly_seasonality": lambda: seasonality.monthly_counts(facts),
        "daily_bookings": lambda: seasonality.daily_bookings(facts),
        "daily_demand": lambda: seasonality.daily_demand(facts),
        "calendar_grid": lambda: seasonality.calendar_grid(facts, year),
    }
    with store.publication() as draft:
        run_concurrently(
            store.spark,
            lambda name: draft.replace(name, report_builders[name]()),
            report_builders,
        )
    return draft


def count_report_rows(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each published report."""
    row_counts = {
        name: df.agg(count("*").alias("row_count"))
        for name, df in snapshot.read_all().items()
    }
    return stack_tables(row_counts, "report")
