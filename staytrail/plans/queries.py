"""Entry points that run the batch jobs on a folder of input tables.

Each job publishes to ``target`` (by default a new folder under ``spark.checkpoint.dir``) and reads its result back.
Scoring jobs load the conversion model from ``model``, training it first only if none exists.
"""

import re
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staytrail.defaults import AS_OF, BACKTEST_AS_OF, CALENDAR_YEAR, FLAGSHIP_HOTEL
from staytrail.models.publishing import has_model
from staytrail.models.queries import conversion_model, conversion_model_and_users
from staytrail.names import FACT_TABLES
from staytrail.operators.lineage import new_scratch_path
from staytrail.plans import backtest, exploration, intake, scoring, warehouse
from staytrail.sources.folder import (
    read_aliases,
    read_events,
    read_hosts,
    read_stored_tables,
)
from staytrail.sources.store import TableStore
from staytrail.tables.bookings import union_facts
from staytrail.tables.parameters import (
    parameter_column_groups,
    count_non_null_parameters,
)
from staytrail.tables.users import user_table
from staytrail.tables.validation import count_rule_violations

# Table with one column per parameter key. Additional key groups go to tables suffixed _2, _3 and so on.
WIDE_EVENTS = "wide_events"


def initial_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the user and fact tables for all visitors with a key event. Return one row per published user."""
    snapshot = warehouse.initial_load(
        _get_store(spark, target), read_events(spark, folder), read_hosts(spark, folder)
    )
    return warehouse.visitor_overview(snapshot.read_all())


def daily_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = AS_OF,
    model: str | None = None,
) -> DataFrame:
    """Refresh and score the stored tables. Return one row per published user, or no rows if no visitor is affected."""
    events = read_events(spark, folder)
    hosts = read_hosts(spark, folder)
    stored = read_stored_tables(spark, folder)
    store = _get_store(spark, target)
    snapshot = warehouse.refresh(
        store,
        events,
        hosts,
        as_of,
        lambda: conversion_model(spark, folder, model),
        stored,
    )
    if snapshot is None:
        return warehouse.scored_overview(stored).filter(lit(False))
    return warehouse.scored_overview(snapshot.read_all())


def load_then_refresh(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = AS_OF,
    model: str | None = None,
) -> DataFrame:
    """Load the tables if the target has none, then refresh and score them. Return one row per published user."""
    events = read_events(spark, folder)
    hosts = read_hosts(spark, folder)
    store = _get_store(spark, target)
    snapshot = warehouse.load_then_refresh(
        store, events, hosts, as_of, lambda: conversion_model(spark, folder, model)
    )
    return warehouse.scored_overview(snapshot.read_all())


def score_users(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score every stored user with the saved conversion model, and publish the prediction table."""
    users = read_stored_tables(spark, folder, "users")["users"]
    predictions = scoring.predict(conversion_model(spark, folder, model), users)
    return _publish_and_read(spark, target, scoring.PREDICTIONS, predictions)


def rank_prospects(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Publish the visitors who have not converted, ranked by descending conversion probability."""
    prospects = scoring.ranked_prospects(
        *conversion_model_and_users(spark, folder, model)
    )
    return _publish_and_read(spark, target, scoring.PROSPECTS, prospects)


def backtest_saved_model(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    as_of: date = BACKTEST_AS_OF,
    model: str | None = None,
) -> DataFrame:
    """Rank prospects at ``as_of`` with the model trained for that date, and publish their conversion outcomes."""
    events = read_events(spark, folder)
    model_store = _get_store(spark, model)
    if not has_model(model_store.current()):
        backtest.train_as_of(model_store, events, as_of)
    return _publish_and_read(
        spark,
        target,
        backtest.BACKTEST,
        backtest.backtest(model_store.current(), events, as_of),
    )


def land_event_log(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Copy the raw log into daily partitions so that daily jobs can prune them. Return one summary row per day."""
    return intake.summarize_landed_days(
        intake.land_events(
            _get_store(spark, target), read_events(spark, folder, verify=True)
        )
    )


def validate_events(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine raw rows that the table jobs cannot process. Return the violation count per rule."""
    snapshot = intake.validate_and_quarantine_events(
        _get_store(spark, target), read_events(spark, folder, verify=True), strict
    )
    return count_rule_violations(snapshot.read(intake.CHECKED_EVENTS))


def widen_all_event_params(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the event log with one column per parameter key. Return the non-null count of each such column."""
    first, *rest = parameter_column_groups(read_events(spark, folder))
    wide_tables = {
        WIDE_EVENTS: first,
        **{f"{WIDE_EVENTS}_{index}": df for index, df in enumerate(rest, 2)},
    }
    with _get_store(spark, target).publication() as draft:
        for stale_table in [
            name for name in draft.tables if re.fullmatch(rf"{WIDE_EVENTS}_\d+", name)
        ]:
            draft.withdraw(stale_table)
        draft.replace_all(wide_tables)
    return reduce(
        DataFrame.union,
        [count_non_null_parameters(draft.read(name)) for name in wide_tables],
    )


def exploration_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    year: int = CALENDAR_YEAR,
    flagship: str = FLAGSHIP_HOTEL,
) -> DataFrame:
    """Publish all audience, funnel, price and seasonality reports. Return the row count of each."""
    events = read_events(spark, folder)
    hosts = read_hosts(spark, folder)
    aliases = read_aliases(spark, folder)
    snapshot = exploration.publish_exploration_reports(
        _get_store(spark, target), events, hosts, aliases, year, flagship
    )
    return exploration.count_report_rows(snapshot)


def _get_store(spark: SparkSession, target: str | None) -> TableStore:
    return TableStore(spark, target or new_scratch_path(spark, "tables"))


def _publish_and_read(
    spark: SparkSession, target: str | None, table_name: str, df: DataFrame
) -> DataFrame:
    return _get_store(spark, target).publish({table_name: df}).read(table_name)
