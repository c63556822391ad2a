"""Batch scoring of users with the saved conversion model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from staytrail.features.datasets import CONVERSION
from staytrail.models.saved import SavedModel
from staytrail.models.training import prediction_columns
from staytrail.names import USER
from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import with_row_number
from staytrail.tables.users import converted

PREDICTIONS = "predictions"
PROSPECTS = "prospects"


def predict(model: SavedModel, users: DataFrame) -> DataFrame:
    """Add ``conversion_prediction`` and ``conversion_probability`` to ``users``."""
    return model.score(users).select(*users.columns, *prediction_columns(CONVERSION))


def ranked_prospects(model: SavedModel, users: DataFrame) -> DataFrame:
    """Rank users who have not converted by descending conversion probability, breaking ties by ascending user ID."""
    scored = materialize(predict(model, users.filter(~converted())))
    return with_row_number(
        scored, [desc("conversion_probability"), USER], "prospect_rank"
    )
