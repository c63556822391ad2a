"""Streaming jobs that derive booking facts, the daily funnel and unmet demand from raw events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from staytrail.names import NO_AVAILABILITY
from staytrail.operators.concurrency import run_concurrently
from staytrail.operators.intervals import count_covered_days
from staytrail.operators.joins import LookupTable
from staytrail.operators.lineage import materialize
from staytrail.reports.funnel import funnel_by_day
from staytrail.sources.store import Transaction, TableStore
from staytrail.streaming.sinks import AVAILABLE_NOW_TRIGGER, UpsertTable, start_stream
from staytrail.tables.bookings import booking_facts, split_facts
from staytrail.tables.events import filter_identified_events
from staytrail.tables.hotels import resolve_hotel_aliases, fill_unknown_hotel

DAILY_FUNNEL = UpsertTable("daily_funnel", ("event_day",))
UNMET_DEMAND = UpsertTable("unmet_demand", ("hotel_name", "stay_day"))


def append_booking_facts(
    events: DataFrame,
    store: TableStore,
    hosts: LookupTable,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Atomically append each micro-batch's purchases, carts and failed searches to their fact tables."""

    def write_batch(facts: DataFrame, txn: Transaction) -> None:
        tables = split_facts(materialize(facts))
        run_concurrently(
            store.spark, lambda name: txn.append(name, tables[name]), tables
        )

    return start_stream(
        booking_facts(events, hosts), store, "booking_facts", write_batch, trigger
    )


def update_daily_funnel(
    events: DataFrame,
    store: TableStore,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update ``DAILY_FUNNEL``. The streaming state holds one row per day."""
    return start_stream(
        funnel_by_day(events), store, DAILY_FUNNEL.name, DAILY_FUNNEL.upsert, trigger
    )


def update_unmet_demand(
    events: DataFrame,
    store: TableStore,
    hosts: LookupTable,
    aliases: LookupTable,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Upsert failed search counts per hotel and stay day into ``UNMET_DEMAND`` to surface sold-out dates promptly.

    The stream is stateless. Each micro-batch is aggregated to daily counts, which are added to the committed totals.
    """
    hotel, day = UNMET_DEMAND.keys

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        searches = fill_unknown_hotel(
            resolve_hotel_aliases(
                booking_facts(batch, hosts, [NO_AVAILABILITY]), aliases
            )
        )
        counts = count_covered_days(
            searches, [hotel], col("check_in"), col("check_out"), col("event_date")
        )
        counts = materialize(counts.toDF(hotel, day, "failed_searches"))
        if UNMET_DEMAND.name in txn:
            counts = counts.unionByName(UNMET_DEMAND.look_up(txn, counts))
        UNMET_DEMAND.upsert(
            counts.groupBy(hotel, day).agg(
                F.sum("failed_searches").alias("failed_searches")
            ),
            txn,
        )

    return start_stream(
        filter_identified_events(events, NO_AVAILABILITY),
        store,
        UNMET_DEMAND.name,
        write_batch,
        trigger,
    )
