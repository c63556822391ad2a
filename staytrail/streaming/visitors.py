"""Streaming jobs that maintain the user table, user scores and the users due for the daily refresh.

User history is stored as the partial aggregates of ``staytrail.tables.users``. These are combined map-side and merged
across batches, whereas per-key streaming state would send all events for a hot key through one task. They are clustered
by a hash of the user ID, so each batch scans only the files and Parquet pages that may contain its users.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, isnotnull, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from staytrail import schemas
from staytrail.features.datasets import CONVERSION, CONVERSION_FEATURES
from staytrail.functions.dates import utc_day
from staytrail.models.saved import SavedModel
from staytrail.models.training import prediction_columns
from staytrail.names import KEY_EVENTS, USER
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize
from staytrail.sources.store import Transaction, TableStore
from staytrail.streaming.sinks import AVAILABLE_NOW_TRIGGER, UpsertTable, start_stream
from staytrail.tables.events import filter_identified_events
from staytrail.tables.users import (
    ALL_ATTRIBUTES,
    merge_partial_aggregates,
    finalize_user_aggregates,
    tally_events,
)

LIVE_USERS = UpsertTable("live_users", (USER,))
LIVE_PREDICTIONS = UpsertTable("live_predictions", (USER,))
TOUCHED_USERS = "touched_users"

_NUM_BUCKETS = 4096


def update_users(
    events: DataFrame,
    store: TableStore,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally update ``LIVE_USERS`` to match the user table built from all events received so far."""

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        users = _update_visitor_aggregates(batch, txn, "user_tallies", ALL_ATTRIBUTES)
        LIVE_USERS.upsert(users.select(*schemas.USERS.names), txn)

    return start_stream(
        events.drop("event_params", "items"),
        store,
        LIVE_USERS.name,
        write_batch,
        trigger,
    )


def update_scores(
    events: DataFrame,
    store: TableStore,
    model: SavedModel,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Rescore users with new events on their full history and upsert the results into ``LIVE_PREDICTIONS``."""

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        users = _update_visitor_aggregates(
            batch, txn, "feature_tallies", CONVERSION_FEATURES.categories
        )
        LIVE_PREDICTIONS.upsert(
            model.score(users).select(
                USER, "events_seen", *prediction_columns(CONVERSION)
            ),
            txn,
        )

    return start_stream(
        events.drop("event_params", "items"),
        store,
        LIVE_PREDICTIONS.name,
        write_batch,
        trigger,
    )


def append_touched_users(
    events: DataFrame,
    store: TableStore,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append new (day, user) pairs from key events to ``TOUCHED_USERS``, along with their refresh date.

    The stream is stateless. Each micro-batch is deduplicated and anti-joined with the stored pairs for the same days.
    """

    def write_batch(batch: DataFrame, txn: Transaction) -> None:
        pairs = materialize(batch.distinct())
        if TOUCHED_USERS in txn:
            pairs = pairs.join(
                _part_for(txn.read(TOUCHED_USERS), pairs, "event_day"),
                pairs.columns,
                "left_anti",
            )
        pending_df = pairs.withColumn("as_of", date_add("event_day", 1))
        txn.append(
            TOUCHED_USERS,
            _cluster_by_column(pending_df, "event_day"),
            lambda df: _cluster_by_column(df, "event_day"),
        )

    key_events = filter_identified_events(events, *KEY_EVENTS).filter(
        isnotnull("event_timestamp")
    )
    user_days = key_events.select(
        utc_day(col("event_timestamp")).alias("event_day"), USER
    )
    return start_stream(user_days, store, TOUCHED_USERS, write_batch, trigger)


def _update_visitor_aggregates(
    batch: DataFrame, txn: Transaction, table: str, attributes: Sequence[str]
) -> DataFrame:
    """Append the batch's partial aggregates and return the final aggregates for the affected users."""

    def cluster_by_bucket(df: DataFrame) -> DataFrame:
        return _cluster_by_column(
            df.withColumn("bucket", pmod(xxhash64(USER), _NUM_BUCKETS).cast("int")),
            "bucket",
        )

    batch_aggs = materialize(cluster_by_bucket(tally_events(batch, attributes)))
    txn.append(
        table,
        batch_aggs,
        lambda df: cluster_by_bucket(merge_partial_aggregates(df.drop("bucket"))),
    )
    candidate_aggs = _part_for(txn.read(table), batch_aggs, "bucket").drop("bucket")
    return finalize_user_aggregates(
        merge_partial_aggregates(
            KeyedTable(batch_aggs.select(USER).distinct(), [USER]).keep(candidate_aggs)
        ),
        attributes,
    )


def _cluster_by_column(rows: DataFrame, column: str) -> DataFrame:
    """Range-partition and sort by ``column`` so that each file and Parquet page covers a narrow range of values."""
    return rows.repartitionByRange(column).sortWithinPartitions(column)


def _part_for(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``stored`` to the batch's days or buckets, using literals so predicate pushdown can skip other pages."""
    values = batch.select(col(column).cast("string")).distinct().collect()
    data_type = batch.schema[column].dataType.simpleString()
    literals = ", ".join(f"CAST('{value}' AS {data_type})" for (value,) in values)
    # Include nulls because partial aggregates stored without a bucket may belong to any user.
    return stored.filter(
        f"{column} IN ({literals}) OR {column} IS NULL" if values else "false"
    )
