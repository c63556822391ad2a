"""Corpus table readers and the held-out label fold that is excluded from all model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize
from staytrail.sources.folder import table_path

FOLDS = 4
HELD_OUT_FOLD = 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(folder, table))


def held_out() -> Column:
    """Check whether a document is held out for model evaluation; false if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``text`` and ``label`` for documents that are not held out and have a non-null ``label_col``.

    Documents with conflicting labels are treated as unlabelled.
    """
    consistent_labels = (
        labels.filter(~held_out())
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter(col("label") == col("highest"))
        .select("doc_id", "label")
    )
    return (
        KeyedTable(materialize(consistent_labels), ["doc_id"])
        .match(docs.select("doc_id", "text"))
        .drop("doc_id")
    )
