"""Daily counts of overlapping date ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)


def count_covered_days(
    df: DataFrame, group_cols: Sequence[str], start: Column, end: Column, skip: Column
) -> DataFrame:
    """Count the rows whose date range covers each ``day``, per group, excluding each row's ``skip`` day.

    Both bounds are inclusive; reversed ranges and ranges with a null bound are ignored. This is a sweep line: each
    row emits +1/-1 deltas at its boundaries instead of exploding into days, so its cost is independent of the range
    length. The window that sums the deltas sees at most one row per group and calendar day.
    """
    skip_flag = coalesce(skip.between(start, end), lit(False)).cast("int")
    deltas = array(
        _delta_struct(unix_date(start), lit(1)),
        _delta_struct(unix_date(end) + 1, lit(-1)),
        _delta_struct(unix_date(skip), -skip_flag),
        _delta_struct(unix_date(skip) + 1, skip_flag),
    )
    window = Window.partitionBy(*group_cols).orderBy("since")
    return (
        df.filter(start <= end)
        .select(*group_cols, inline(deltas))
        .filter(col("step") != 0)
        .groupBy(*group_cols, "since")
        .agg(F.sum("step").alias("step"))
        .select(
            "*",
            F.sum("step").over(window).alias("count"),
            lead("since").over(window).alias("until"),
        )
        .filter(col("count") > 0)
        .select(
            *group_cols,
            explode(sequence("since", col("until") - 1)).alias("day"),
            "count"
        )
        .withColumn("day", date_from_unix_date("day"))
    )


def _delta_struct(epoch_day: Column, delta: Column) -> Column:
    return struct(epoch_day.alias("since"), delta.alias("step"))
