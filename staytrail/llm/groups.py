"""Add group-level aggregates to every row, using salting for groups too large for a window function."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    rows: DataFrame, group_col: str, salt_col: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, specified as ``name=(agg_func, value)`` with ``min``, ``max`` or ``sum``.

    Groups are salted by a hash of ``salt_col``, with as many salt values as there are shuffle partitions. Only the
    partial aggregates, one per salt, are combined in a single task, and the result is joined back on the salted key, so
    groups may be arbitrarily large. Group keys must not be null.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_part", pmod(xxhash64(salt_col), lit(n_salts)))
    group_window = Window.partitionBy(group_col)
    aggregated = (
        salted.groupBy(group_col, "_part")
        .agg(
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            ]
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return salted.join(aggregated, [group_col, "_part"]).drop("_part")
