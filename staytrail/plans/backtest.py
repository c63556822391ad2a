"""Backtesting of a saved model against outcomes observed after its training cutoff."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from staytrail.features.datasets import CONVERSION, label_visitors
from staytrail.features.splits import ShuffledClasses
from staytrail.functions.dates import midnight_us
from staytrail.models import recipes
from staytrail.models.publishing import TRAINED_AS_OF, load_model, train_and_publish
from staytrail.names import CONVERSION_EVENTS, USER
from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import with_running_totals
from staytrail.plans.scoring import predict
from staytrail.sources.store import Snapshot, TableStore
from staytrail.tables.cohorts import known_before
from staytrail.tables.events import filter_identified_events
from staytrail.tables.users import user_table

BACKTEST = "backtest"


def train_as_of(store: TableStore, events: DataFrame, as_of: date) -> None:
    """Train and publish the conversion model using only the events known at the start of ``as_of``."""
    dataset = ShuffledClasses.of(
        label_visitors(known_before(events, as_of)), CONVERSION
    )
    train_and_publish(store, dataset, recipes.PRODUCTION, as_of)


def backtest(model_snapshot: Snapshot, events: DataFrame, as_of: date) -> DataFrame:
    """Score users at ``as_of`` with the published model, without refitting, and flag those who converted later.

    Users who had not yet converted get a ``prospect_rank``. ``converters_reached`` is the cumulative number of
    prospects up to and including that rank who converted later.
    """
    if model_snapshot.labels.get(TRAINED_AS_OF) != as_of.isoformat():
        raise ValueError(
            f"The model in {model_snapshot.store.root} was not trained as of {as_of}."
        )
    users = user_table(known_before(events, as_of))
    outcomes = filter_identified_events(events, *CONVERSION_EVENTS).filter(
        col("event_timestamp") >= midnight_us(as_of)
    )
    scored = materialize(
        predict(load_model(model_snapshot), users)
        .join(
            model_snapshot.read("scores").select(USER, CONVERSION, "split"),
            USER,
            "left",
        )
        .join(
            outcomes.select(USER, lit(1).alias("converted_later")).distinct(),
            USER,
            "left",
        )
        .fillna(0, ["converted_later"])
        .select(
            *users.columns,
            CONVERSION,
            "split",
            "conversion_probability",
            "converted_later",
        )
    )
    is_prospect = col(CONVERSION).eqNullSafe(0)
    sort_key = struct(-col("conversion_probability"), USER)
    prospects = scored.filter(is_prospect).withColumn("prospects", lit(1))
    ranked = with_running_totals(
        prospects, [CONVERSION], sort_key, ["prospects", "converted_later"]
    ).select(
        *scored.columns,
        col("running_prospects").alias("prospect_rank"),
        col("running_converted_later").alias("converters_reached"),
    )
    return ranked.unionByName(scored.filter(~is_prospect), allowMissingColumns=True)
