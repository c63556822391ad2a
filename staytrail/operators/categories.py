"""Counting, ranking and bucketing of categorical columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number, when

from staytrail.names import OTHER
from staytrail.operators.ordering import with_row_number


def rank_by_frequency(df: DataFrame, column: str, count: str, rank: str) -> DataFrame:
    """Count rows per non-null value and rank the values from 1 by descending count, breaking ties by value."""
    counts = df.filter(isnotnull(column)).groupBy(column).agg(F.count("*").alias(count))
    return with_row_number(counts, [desc(count), column], rank).withColumn(
        rank, col(rank).cast("int")
    )


def bucket_rare_categories(
    counts: DataFrame, column: str, count: str, keep: int
) -> Column:
    """Return an expression that preserves the ``keep`` most frequent values and maps the rest to ``Other``.

    ``counts`` must have one row per value. Ties are broken by ascending value, and null always maps to ``Other``.
    """
    top_rows = (
        counts.filter(isnotnull(column))
        .orderBy(desc(count), column)
        .limit(keep)
        .collect()
    )
    return _replace_unlisted_with_other(column, [row[column] for row in top_rows])


def bucket_rare_categories_by_column(
    df: DataFrame, columns: Sequence[str], keep: int
) -> dict[str, Column]:
    """Build ``bucket_rare_categories`` expressions for several string columns in a single pass."""
    counts = (
        df.unpivot([], list(columns), "column", "value")
        .dropna()
        .groupBy("column", "value")
        .count()
    )
    # Spark limits each task to its top ``keep`` values per column before the window shuffle.
    rank = row_number().over(
        Window.partitionBy("column").orderBy(desc("count"), "value")
    )
    top_rows = counts.withColumn("rank", rank).filter(col("rank") <= keep).collect()
    return {
        name: _replace_unlisted_with_other(
            name, [row["value"] for row in top_rows if row["column"] == name]
        )
        for name in columns
    }


def _replace_unlisted_with_other(column: str, allowed_values: Sequence[str]) -> Column:
    return when(col(column).isin(allowed_values), col(column)).otherwise(OTHER)
