"""Predefined segmentation queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from staytrail.names import USER
from staytrail.segments import profiles
from staytrail.segments.clustering import (
    SEGMENT_ATTRIBUTES,
    Audience,
    assign_segments,
    compute_elbow_curve,
    with_centre_distance,
)
from staytrail.segments.silhouette import estimate_silhouette_scores
from staytrail.sources.folder import read_events
from staytrail.tables.users import user_table


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each visitor to one of two behavioural segments, with the squared distance to its centroid."""
    segmented_df = with_centre_distance(assign_segments(_build_audience(spark, folder)))
    return segmented_df.select(
        USER, *SEGMENT_ATTRIBUTES.values(), "cluster", "squared_distance"
    )


def segment_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the within-cluster sum of squares for 2 to 10 segments, for choosing k by the elbow method."""
    return compute_elbow_curve(_build_audience(spark, folder))


def segment_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the mean silhouette score for 2 to 10 segments."""
    return estimate_silhouette_scores(_build_audience(spark, folder))


def segment_metric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary and box-plot statistics for each segment's activity metrics."""
    return profiles.metric_profile(assign_segments(_build_audience(spark, folder)))


def segment_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each segment's visitors by country, brand and device."""
    return profiles.category_counts(assign_segments(_build_audience(spark, folder)))


def segment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each segment's size and conversion rate."""
    return profiles.conversion_rates(assign_segments(_build_audience(spark, folder)))


def _build_audience(spark: SparkSession, folder: str) -> Audience:
    return Audience.of(
        user_table(read_events(spark, folder), tuple(SEGMENT_ATTRIBUTES))
    )
