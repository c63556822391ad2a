"""Initial load and daily incremental refresh of the user and fact tables.

A refresh replaces all rows of the visitors who had a key event on the previous day, rebuilt from their full history.
Replacing instead of appending makes it idempotent, and publishing all tables atomically makes it safe to interrupt.
Predictions are tied to one version of the user table, so they are dropped when users are replaced without rescoring.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from staytrail.models.saved import SavedModel
from staytrail.names import CART, NO_AVAILABILITY, PURCHASE, USER
from staytrail.operators.joins import LookupTable, KeyedTable
from staytrail.operators.lineage import materialize
from staytrail.plans.scoring import PREDICTIONS, predict
from staytrail.schemas import STORED_TABLES
from staytrail.sources.store import Snapshot, TableStore
from staytrail.tables.bookings import booking_facts, union_facts, split_facts
from staytrail.tables.cohorts import key_event_visitors, known_before, touched_visitors
from staytrail.tables.users import user_table

log = logging.getLogger(__name__)

# Optional user table column: the as-of date of the run that last built the visitor's row.
BUILT_AS_OF = "built_as_of"

# Lazy loader for the conversion model, called only when there are users to score.
ModelSource = Callable[[], SavedModel]

_FACT_COUNTS = {
    PURCHASE: "purchase_rows",
    CART: "cart_rows",
    NO_AVAILABILITY: "no_availability_rows",
}


def initial_load(
    store: TableStore, events: DataFrame, hosts: LookupTable, as_of: date | None = None
) -> Snapshot:
    """Publish the user and fact tables for all visitors with a key event, overwriting any existing ones.

    If ``as_of`` is set, use only the events known before that date, record the date for ``catch_up``, and add the
    ``built_as_of`` column to the user table.
    """
    events = known_before(events, as_of) if as_of else events
    users = user_table(key_event_visitors(events).keep(events))
    with store.publication() as draft:
        draft.labels["as_of"] = as_of and as_of.isoformat()
        draft.withdraw(PREDICTIONS)
        # Every fact is a key event, so no join is needed to restrict the facts to the cohort.
        draft.replace_all(
            {
                "users": _with_built_as_of(users, as_of) if as_of else users,
                **build_fact_tables(events, hosts),
            }
        )
    return draft


def refresh(
    store: TableStore,
    events: DataFrame,
    hosts: LookupTable,
    as_of: date,
    model: ModelSource | None = None,
    stored: Mapping[str, DataFrame] | None = None,
) -> Snapshot | None:
    """Rebuild the affected visitors and, given a model, score all users. Write nothing if no visitor is affected.

    The refresh starts from the store's latest snapshot, unless ``stored`` supplies the user and fact tables.
    """
    affected = touched_visitors(events, as_of)
    if affected.is_empty:
        log.info(
            "Nobody had a key event on the day before %s, so the tables stay as they are",
            as_of,
        )
        return None
    history = affected.keep(events)
    with store.publication() as draft:
        stored = stored or {name: draft.read(name) for name in STORED_TABLES}
        users = _with_built_as_of(user_table(history), as_of).select(
            *stored["users"].columns
        )
        rebuilt = {"users": users, **build_fact_tables(history, hosts)}
        draft.replace_all(
            {
                name: replace_visitor_rows(stored[name], affected, df)
                for name, df in rebuilt.items()
            }
        )
        draft.withdraw(PREDICTIONS)
        if model:
            draft.replace(PREDICTIONS, predict(model(), draft.read("users")))
        draft.labels["as_of"] = as_of.isoformat()
    return draft


def load_then_refresh(
    store: TableStore,
    events: DataFrame,
    hosts: LookupTable,
    as_of: date,
    model: ModelSource | None = None,
) -> Snapshot:
    """Run the daily job: load the tables if they do not exist yet, then refresh and score them."""
    snapshot = store.current()
    if "users" not in snapshot:
        snapshot = initial_load(store, events, hosts)
    last_run = get_last_run_date(snapshot)
    if last_run and (as_of - last_run).days > 1:
        log.warning(
            "The tables are as of %s. This refresh skips the days in between; a catch-up would not",
            last_run,
        )
    return refresh(store, events, hosts, as_of, model) or snapshot


def catch_up(
    store: TableStore,
    events: DataFrame,
    hosts: LookupTable,
    through: date,
    model: ModelSource | None = None,
) -> Snapshot:
    """Backfill the daily refreshes after the last published one, up to and including ``through``.

    Each refresh uses only the events known before its date. After a failure, a rerun resumes at the first unfinished day.
    """
    day = get_last_run_date(store.current())
    if day is None:
        raise LookupError(
            f"{store.root} has no dated load or refresh to continue from."
        )
    while day < through:
        day += timedelta(days=1)
        refresh(store, known_before(events, day), hosts, day, model)
    return store.current()


def build_fact_tables(events: DataFrame, hosts: LookupTable) -> dict[str, DataFrame]:
    """Build the three fact tables in a single pass over the events."""
    return split_facts(materialize(booking_facts(events, hosts)))


def replace_visitor_rows(
    stored: DataFrame, visitors: KeyedTable, rebuilt: DataFrame
) -> DataFrame:
    """Upsert by visitor: drop the given visitors' rows from ``stored`` and append their ``rebuilt`` rows."""
    return visitors.remove(stored).unionByName(rebuilt)


def with_origin(users: DataFrame, stored: DataFrame, affected: KeyedTable) -> DataFrame:
    """Add ``origin`` to the refreshed ``users``: ``kept``, ``replaced`` or ``added``, relative to ``stored``."""
    replaced = affected.keep(stored).select(USER, lit("replaced").alias("origin"))
    origins = materialize(
        affected.table.join(replaced, USER, "left").fillna("added", ["origin"])
    )
    return KeyedTable(origins, [USER]).attach(users).fillna("kept", ["origin"])


def visitor_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each user with their row count in each fact table and their total purchase value."""
    totals = (
        union_facts(tables)
        .groupBy(USER)
        .agg(
            *[
                count_if(col("fact") == fact_type).alias(name)
                for fact_type, name in _FACT_COUNTS.items()
            ],
            F.sum("booking_value").alias("booking_total"),
        )
    )
    users = tables["users"]
    metric_cols = totals.drop(USER).columns
    base_cols = STORED_TABLES["users"].names
    overview = users.join(totals, USER, "left").fillna(0, metric_cols)
    return overview.select(*base_cols, *metric_cols, *users.drop(*base_cols).columns)


def scored_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``visitor_overview`` with the prediction columns, which are null if there are no predictions."""
    score_types = {"conversion_prediction": "int", "conversion_probability": "double"}
    overview = visitor_overview(tables)
    if PREDICTIONS not in tables:
        return overview.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in score_types.items()}
        )
    return overview.join(tables[PREDICTIONS].select(USER, *score_types), USER, "left")


def get_last_run_date(snapshot: Snapshot) -> date | None:
    """Return the as-of date of the latest load or refresh, or ``None`` if it was not recorded."""
    as_of_label = snapshot.labels.get("as_of")
    return date.fromisoformat(as_of_label) if as_of_label else None


def _with_built_as_of(users: DataFrame, as_of: date) -> DataFrame:
    return users.withColumn(BUILT_AS_OF, lit(as_of))
