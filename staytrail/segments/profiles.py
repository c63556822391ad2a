"""Segment profiling reports. All take the output of ``assign_segments``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from staytrail.names import ACTIVITY_METRICS
from staytrail.operators.quantiles import QUARTILES, compute_distribution_stats
from staytrail.segments.clustering import SEGMENT_ATTRIBUTES


def metric_profile(segmented_df: DataFrame) -> DataFrame:
    """Compute exact summary and box-plot statistics for each activity metric per cluster."""
    stat_cols = [
        "mean",
        "std",
        "minimum",
        *QUARTILES,
        "maximum",
        "lower_whisker",
        "upper_whisker",
        "outliers",
    ]
    long_df = segmented_df.unpivot("cluster", list(ACTIVITY_METRICS), "metric", "value")
    group_cols = ["cluster", "metric"]
    return compute_distribution_stats(long_df, group_cols).select(
        *group_cols, col("size").alias("visitors"), *stat_cols
    )


def category_counts(segmented_df: DataFrame) -> DataFrame:
    """Count each cluster's visitors by country, brand and device, with each category's total across clusters."""
    return (
        segmented_df.select(
            "cluster",
            *[col(column).alias(attr) for attr, column in SEGMENT_ATTRIBUTES.items()]
        )
        .unpivot("cluster", None, "dimension", "category")
        .groupBy("cluster", "dimension", "category")
        .agg(count("*").alias("visitors"))
        .withColumn(
            "category_visitors",
            F.sum("visitors").over(Window.partitionBy("dimension", "category")),
        )
    )


def conversion_rates(segmented_df: DataFrame) -> DataFrame:
    """Compute each cluster's size and conversion rate."""
    return (
        segmented_df.groupBy("cluster")
        .agg(count("*").alias("visitors"), count_if("converted").alias("converters"))
        .withColumn("conversion_rate", col("converters") / col("visitors"))
    )
