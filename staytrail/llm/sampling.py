"""Bounded text samples for training classifiers."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    least,
    length,
    lit,
    pmod,
    xxhash64,
)

from staytrail.llm.batches import measure_texts, text_bytes
from staytrail.names import SEED
from staytrail.operators.concurrency import task_count

_DRAW_RANGE = 2**62

# Spark holds several copies of a task's result while collecting it, so samples are collected in small partitions.
_TEXTS_PER_TASK = 128


@dataclass(frozen=True)
class SampleSize:
    """Sample size limits: at most ``rows`` distinct texts, or fewer if their total size would exceed ``text_bytes``."""

    rows: int = 4000
    text_bytes: int = 8 * 2**20


def draw(seed: int = SEED) -> Column:
    """Return a pseudorandom seeded hash of each row's text, so duplicates always end up in the same split."""
    return pmod(xxhash64(lit(seed), text_bytes()), lit(_DRAW_RANGE))


def collect_sample_measurements(
    docs: DataFrame, size: SampleSize, measure_fn: Callable[[bytes], tuple], schema: str
) -> tuple[pa.Table, int]:
    """Return the ``draw`` and ``schema`` columns for the distinct texts with the lowest draws, and the total row count.

    ``measure_fn`` runs in parallel, and only the results are collected, ordered by ``draw``.
    """
    sample_df, row_count = bottom_k_sample(docs, size)
    num_tasks = task_count(min(row_count, size.rows), _TEXTS_PER_TASK)
    partitioned_df = (
        sample_df.orderBy("draw")
        .limit(size.rows)
        .repartitionByRange(num_tasks, "draw")
        .sortWithinPartitions("draw")
    )
    return (
        measure_texts(partitioned_df, measure_fn, schema).drop("text").toArrow(),
        row_count,
    )


def bottom_k_sample(docs: DataFrame, size: SampleSize) -> tuple[DataFrame, int]:
    """Return an approximately sized sample of distinct texts with their ``draw``, and the total row count.

    The final sample is the first ``size.rows`` of these texts, ordered by ``draw``.
    """
    texts = docs.select("text", draw().alias("draw"))
    # Cap lengths so a few huge texts cannot shrink the sample to nothing. Their features are bounded at any length.
    capped_length = least(length(text_bytes()) + 1, lit(size.text_bytes))
    row_count, distinct_count, mean_bytes = texts.agg(
        count("*"), approx_count_distinct("draw"), avg(capped_length)
    ).first()
    fraction = (
        min(1.0, min(size.rows, size.text_bytes / mean_bytes) / distinct_count)
        if row_count
        else 1.0
    )
    return texts.filter(col("draw") < int(fraction * _DRAW_RANGE)).distinct(), row_count
