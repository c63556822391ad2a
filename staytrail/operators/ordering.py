"""Distributed row numbers and running totals that avoid moving a whole table or group into one partition.

Rows are range-partitioned by sort order. Each partition is processed independently, then offset by the preceding
partitions. Range boundaries are resampled on every evaluation, so the partitioned data is materialized before use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from staytrail.functions.literals import constant
from staytrail.operators.lineage import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a gapless 1-based row number in the given order. Tied rows get consecutive numbers."""
    # Break ties by input partition ID, so that even a long run of equal rows is split across range partitions.
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = get(constant(offsets, "array<bigint>"), col("_range"))
    return partitioned.select(*df.columns, (col("_id") + offset).alias(output_col))


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<name>`` (inclusive cumulative sum) and ``total_<name>`` (group total) for each of ``sum_cols``.

    Group columns must not be null, and ``order_by`` must be unique within a group: aggregate ties first.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    segment_cols = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Prepend each (group, partition) segment's offset as an extra row, which avoids a join for any number of groups.
    offset_rows = (
        partitioned.groupBy(*segment_cols)
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *segment_cols,
            lit(True).alias("_head"),
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"_{name}")
                for name in sum_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"_total_{name}")
                for name in sum_cols
            ],
        )
    )
    data_rows = partitioned.withColumns(
        {"_head": lit(False), **{f"_{name}": col(name) for name in sum_cols}}
    )
    segment_window = Window.partitionBy(*segment_cols).orderBy(desc("_head"), order_by)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_cols = {
        **{
            f"running_{name}": F.sum(f"_{name}").over(running_window)
            for name in sum_cols
        },
        **{
            f"total_{name}": F.max(f"_total_{name}").over(running_window)
            for name in sum_cols
        },
    }
    # Assign one range per task. Hash partitioning would give some tasks several ranges and others none.
    return (
        data_rows.unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(max(1, partitioned.rdd.getNumPartitions()), "_range")
        .withColumns(output_cols)
        .filter(~col("_head"))
        .select(*df.columns, *output_cols)
    )


def nulls_last_sort_key(*columns: str) -> Column:
    """Build a struct that sorts by the given columns with nulls last, for selecting a row with ``min`` or ``max``.

    Unlike a ranking window, these aggregates benefit from partial aggregation before the shuffle.
    """
    return struct(
        *[
            field
            for name in columns
            for field in (isnull(name).alias(f"_no_{name}"), col(name))
        ]
    )
