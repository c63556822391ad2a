"""Persistence for a boosted tree model and the feature encoding it was trained with."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from staytrail.features.encoding import Encoding
from staytrail.models.learners import boosted_score


@dataclass(frozen=True)
class SavedModel:
    """A model loaded from ``folder``."""

    folder: str
    encoding: Encoding
    trees: GBTClassificationModel

    @classmethod
    def save(
        cls,
        spark: SparkSession,
        folder: str,
        encoding: Encoding,
        model: GBTClassificationModel,
    ) -> "SavedModel":
        """Write a model to a new folder and return the reloaded copy."""
        model.save(f"{folder}/trees")
        encoding.save(folder)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SavedModel":
        return cls(
            folder,
            Encoding.load(spark, folder),
            GBTClassificationModel.load(f"{folder}/trees"),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. It depends only on the row's own features and requires no shuffle."""
        return self.encoding.with_parts(df).select(
            *df.columns, boosted_score(self.trees)
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Read the nodes of all trees from the saved Parquet files, as MLlib's Python API does not expose them."""
        return spark.read.parquet(f"{self.folder}/trees/data").select(
            "treeID", "nodeData.*"
        )
