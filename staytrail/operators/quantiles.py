"""Per-group summary and box plot statistics for a ``value`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


def compute_distribution_stats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact count, mean, sample standard deviation, min, max, quartiles, whiskers and outlier count.

    Spark's ``percentile`` holds all distinct values of a group in one task. This function counts and ranks them
    across tasks instead, and linearly interpolates each quartile between the two nearest ranks. Rows with a null
    value or group key are dropped.
    """
    value, frequency = col("value"), col("copies")
    non_null = df.dropna(subset=[*group_cols, "value"])
    counts = materialize(
        non_null.groupBy(*group_cols, "value").agg(count("*").alias("copies"))
    )
    group_stats = (
        with_running_totals(counts, group_cols, value, ["copies"])
        .groupBy(*group_cols)
        .agg(
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
            *[
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
        )
    )
    iqr_margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = value.between(col("q1") - iqr_margin, col("q3") + iqr_margin)
    return (
        KeyedTable(materialize(group_stats), group_cols)
        .attach(counts)
        .groupBy(*group_stats.columns)
        .agg(
            F.sum(frequency).alias("size"),
            sqrt(
                try_divide(
                    F.sum(frequency * (value - col("mean")) ** 2), F.sum(frequency) - 1
                )
            ).alias("std"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            F.min(when(is_inlier, value)).alias("lower_whisker"),
            F.max(when(is_inlier, value)).alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(frequency)).alias("outliers"),
        )
    )


def _quantile(probability: float) -> Column:
    position = (col("total_copies") - 1) * probability
    lower = F.min(when(col("running_copies") > floor(position), col("value")))
    upper = F.min(when(col("running_copies") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def approximate_quartiles(
    df: DataFrame, group_cols: Sequence[str], relative_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max, plus quartiles from a mergeable sketch, in a single aggregation."""
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), int(1 / relative_error)
    )
    return df.groupBy(*group_cols).agg(
        count("value").alias("size"),
        F.min("value").alias("minimum"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("value").alias("maximum"),
    )
