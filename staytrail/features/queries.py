"""Predefined queries that build model inputs and feature statistics from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staytrail.features import datasets, statistics
from staytrail.features.datasets import CONVERSION, CONVERSION_FEATURES
from staytrail.features.encoding import Encoding, feature_rows, quadratic_term_rows
from staytrail.features.neighbours import nearest_neighbours
from staytrail.features.oversampling import synthetic_feature_rows
from staytrail.features.splits import ShuffledClasses
from staytrail.names import ACTIVITY_METRICS, USER
from staytrail.operators.lineage import materialize
from staytrail.sources.folder import read_aliases, read_events, read_hosts


def conversion_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled visitor table for conversion models, with balanced class weights."""
    return datasets.with_class_weights(
        materialize(_load_labelled_visitors(spark, folder)), CONVERSION
    )


def cart_completion_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled table of visitors who chose a room, with their profile and first purchase (or first cart)."""
    hosts = read_hosts(spark, folder)
    aliases = read_aliases(spark, folder)
    return datasets.label_room_choices(read_events(spark, folder), hosts, aliases)


def conversion_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run a t-test comparing converters and non-converters on each activity metric."""
    numeric_df = datasets.label_visitors(read_events(spark, folder), categories=())
    return statistics.t_tests(numeric_df, CONVERSION, ACTIVITY_METRICS)


def feature_vif(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the variance inflation factors of the numeric visitor features, with and without page views."""
    features = CONVERSION_FEATURES.numbers
    feature_sets = {
        "all": features,
        "without_views": [name for name in features if name != "num_views"],
    }
    numeric_df = datasets.label_visitors(read_events(spark, folder), categories=())
    return statistics.variance_inflation(numeric_df, feature_sets)


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode visitors as a named feature matrix: one-hot categories followed by standardised numeric features."""
    return feature_rows(*_load_visitors_and_encoding(spark, folder))


def polynomial_features(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the encoded visitor features to all polynomial terms up to degree two."""
    return quadratic_term_rows(*_load_visitors_and_encoding(spark, folder))


def stratified_split(
    spark: SparkSession, folder: str, test_share: float = 0.2, folds: int = 5
) -> DataFrame:
    """Assign each visitor to a train/test split and a cross-validation fold, both stratified by conversion."""
    shuffled = ShuffledClasses.of(
        datasets.label_visitors(read_events(spark, folder), categories=()), CONVERSION
    )
    return shuffled.rows.select(
        USER, CONVERSION, shuffled.split(test_share), shuffled.fold(folds)
    )


def approx_converter_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each converter's five approximate nearest neighbours among the other converters."""
    visitors, encoding = _load_visitors_and_encoding(spark, folder)
    return nearest_neighbours(visitors.filter(col(CONVERSION) == 1), encoding)


def oversample_minority(spark: SparkSession, folder: str) -> DataFrame:
    """Generate enough synthetic minority-class visitors with SMOTE to balance the classes."""
    return synthetic_feature_rows(
        *_load_visitors_and_encoding(spark, folder), CONVERSION
    )


def _load_labelled_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return datasets.label_visitors(read_events(spark, folder))


def _load_visitors_and_encoding(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Encoding]:
    visitors = materialize(_load_labelled_visitors(spark, folder))
    return visitors, Encoding.fit(visitors, CONVERSION_FEATURES)
