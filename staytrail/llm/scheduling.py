"""Priority scheduling: assign each slot to the highest-priority released job, without iterating over the slots.

The set of slots used by the top k jobs depends only on their release times. These are the slots in which a queue of
only those jobs is non-empty, which can be computed from a running sum and a running minimum. Evaluating several values
of k at once narrows the priority range of each slot's job. This repeats within each range until it contains one job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    when,
)

from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import with_row_number

# Number of subranges that each priority range is split into per pass.
_PARTS = 16


def assign_slots(
    jobs: DataFrame, priority_cols: Sequence[str], piece_rows: int = 8192
) -> DataFrame:
    """Add ``slot``, assigning each slot to the first job in ``priority_cols`` order that has reached its ``release``.

    The cost is O(n log n) in the number of jobs, regardless of gaps between release times. Rows are processed in chunks
    of at most ``piece_rows``, which does not affect the result.
    """
    ranked_df = with_row_number(jobs, priority_cols, "_rank").withColumn(
        "_rank", col("_rank") - 1
    )
    releases = ranked_df.select(
        col("release").alias("time"), lit(False).alias("is_slot"), "_rank"
    )
    slots = _busy_slots(releases, piece_rows).withColumns(
        {"is_slot": lit(True), "_rank": lit(0)}
    )
    events = with_row_number(
        releases.unionByName(slots), ["time", "is_slot", "_rank"], "number"
    )
    job_count, width = ranked_df.count(), 1
    while width < job_count:
        width *= _PARTS
    while width > 1:
        events = materialize(_narrow_rank_ranges(events, width, piece_rows))
        width //= _PARTS
    return ranked_df.join(
        events.filter("is_slot").select("_rank", col("time").alias("slot")), "_rank"
    ).drop("_rank")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _busy_slots(releases: DataFrame, piece_rows: int) -> DataFrame:
    """Return the ``time`` of every slot in which a job is scheduled."""
    row_number = col("number")
    offset = col("time") - col("number")
    queue_df = with_row_number(releases, ["time", "_rank"], "number").withColumn(
        "piece", integer_divide(row_number, piece_rows)
    )
    preceding_window = Window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_offsets = queue_df.groupBy("piece").agg(F.max(offset).alias("lead"))
    preceding_offsets = chunk_offsets.select(
        "piece", F.max("lead").over(preceding_window).alias("carried")
    )
    local_max_offset = F.max(offset).over(Window.partitionBy("piece").orderBy("number"))
    return queue_df.join(preceding_offsets, "piece").select(
        (row_number + greatest(local_max_offset, "carried")).alias("time")
    )


def _narrow_rank_ranges(events: DataFrame, width: int, piece_rows: int) -> DataFrame:
    """Advance each slot's ``_rank`` from the start of its range of ``width`` ranks to the start of its job's subrange.

    The balance at a split point is the running count of releases in earlier subranges minus the running count of slots.
    When it reaches a new minimum, none of those jobs is waiting, so the slot belongs to a later subrange.
    """
    rank = col("_rank")
    step = width // _PARTS
    splits = range(1, _PARTS)
    is_chunked = 2 * width > piece_rows
    chunk_id = integer_divide(col("number"), piece_rows) if is_chunked else lit(0)
    bucketed_df = events.withColumns(
        {
            "range": integer_divide(rank, width),
            "part": integer_divide(rank % width, step),
            "piece": chunk_id,
        }
    )

    chunk_window = Window.partitionBy("range", "piece").orderBy("number")
    running_window, preceding_window = (
        chunk_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    deltas = {
        split: when(col("is_slot"), -1).otherwise((col("part") < split).cast("int"))
        for split in splits
    }
    balances = bucketed_df.withColumns(
        {
            f"balance{split}": F.sum(deltas[split]).over(running_window)
            for split in splits
        }
    )
    min_balances = balances.withColumns(
        {
            f"low{split}": F.min(f"balance{split}").over(preceding_window)
            for split in splits
        }
    )
    if is_chunked:
        min_balances = min_balances.join(
            _count_waiting_jobs(balances, splits), ["range", "piece"]
        )
    else:
        min_balances = min_balances.withColumns(
            {f"waiting{split}": lit(0) for split in splits}
        )
    new_min_flags = [
        col(f"balance{split}") < least(f"low{split}", -col(f"waiting{split}"))
        for split in splits
    ]
    return min_balances.withColumn(
        "_rank", rank + step * sum(flag.cast("long") for flag in new_min_flags)
    ).select(*events.columns)


def _count_waiting_jobs(balances: DataFrame, splits: range) -> DataFrame:
    """Count the jobs ranked before each split point that are waiting at the start of each chunk of a range."""
    chunk_stats = balances.groupBy("range", "piece").agg(
        *[max_by(f"balance{split}", "number").alias(f"net{split}") for split in splits],
        *[F.min(f"balance{split}").alias(f"low{split}") for split in splits],
    )
    preceding_window = (
        Window.partitionBy("range")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_balances = chunk_stats.withColumns(
        {
            f"start{split}": coalesce(
                F.sum(f"net{split}").over(preceding_window), lit(0)
            )
            for split in splits
        }
    )

    def count_waiting(split: int) -> Column:
        min_balance = F.min(col(f"start{split}") + col(f"low{split}")).over(
            preceding_window
        )
        return (col(f"start{split}") - least(min_balance, lit(0))).alias(
            f"waiting{split}"
        )

    return start_balances.select("range", "piece", *map(count_waiting, splits))
