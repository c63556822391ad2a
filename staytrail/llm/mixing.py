"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling (Baruah et al. 1996).

Each source is shuffled and split into blocks. Block k of a source with weight w is released at slot floor(k / w) and is
due before slot ceil((k + 1) / w). Each slot is assigned to the released block with the earliest deadline, so after any
number of slots t, the number of blocks scheduled for a source differs from w * t by less than one.

A weights DataFrame may contain any number of sources, and every block is scheduled explicitly. A small mapping of
weights is converted to integer shares, whose schedule repeats with a period equal to their sum: one period is computed
and used as a lookup table for all blocks. Both paths are implemented with DataFrame functions.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from staytrail.functions.literals import constant
from staytrail.functions.naming import unique_column_name
from staytrail.llm.arrays import index_range, let
from staytrail.llm.scheduling import assign_slots, integer_divide
from staytrail.names import SEED
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import with_row_number, with_running_totals

# Weight mappings whose exact ratio needs a longer period are rounded to this many shares, at least one per source.
MAX_PERIOD = 10_000

# Generate blocks in chunks of this size so that no single task has to enumerate all blocks of a large source.
_BLOCKS_PER_RUN = 1024

RESULT_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

# Weights by source. The None key groups all unlisted sources, including the null source, into a single source.
Weights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame, weights: Weights | DataFrame, block_size: int = 1, seed: int = SEED
) -> DataFrame:
    """Assign each row a position in a weighted mix of ``source`` values, in blocks of ``block_size`` rows.

    Adds the source's ``target_weight``; the row's ``block`` within its source; that block's ``release``, ``deadline``
    and ``slot``; and the row's ``position`` in the mix. The mix ends as soon as any source is exhausted, since the
    weights can no longer be met. ``selected`` flags the rows before that cutoff, whose positions are contiguous from 0.

    All columns are shuffled, so drop the text column if only ids are needed. A source does not have to fit in one task.
    Rows from sources without a positive weight are not selected, and their other result columns are null. Deadline ties
    go to the source listed first. Duplicate rows and null ids each get their own position. Empty input returns no rows.

    ``weights`` may also be a DataFrame with one row per ``source`` and its ``weight``. In that case null is a regular
    source, and deadline ties are broken by name, nulls last. A source is then exhausted only when it is scheduled with
    no rows left. A partial last block is followed directly by the next block in the mix; otherwise any source smaller
    than one block would end the mix at its first slot.
    """
    if block_size < 1:
        raise ValueError("A block must hold at least one row.")
    if isinstance(weights, DataFrame):
        return _mix_by_weight_table(docs, weights, block_size, seed)
    spark = docs.sparkSession
    shares = to_integer_shares(weights)
    schedule = _PfairSchedule(spark, list(shares.values()), block_size)
    lane_by_source = {source: -1 for source in weights} | {
        source: lane for lane, source in enumerate(shares)
    }
    default_lane = lane_by_source.pop(None, -1)
    mapped_lane = try_element_at(
        constant(lane_by_source, "map<string,int>"), col("source").cast("string")
    )
    lane = coalesce(mapped_lane, lit(default_lane))

    numbered_df = _shuffle_lanes(docs, lane, seed)
    row_counts = dict(numbered_df.groupBy("lane").count().collect())
    lane_sizes = [row_counts.get(lane, 0) for lane in range(len(shares))]
    lane_offsets = [
        1 + row_counts.get(-1, 0) + sum(lane_sizes[:lane])
        for lane in range(len(shares))
    ]
    ranked_df = numbered_df.withColumn(
        "rank",
        col("number") - get(constant(lane_offsets, "array<bigint>"), col("lane")),
    )

    first_missing_df = spark.range(1).select(
        posexplode(constant(lane_sizes, "array<bigint>")).alias("lane", "rank")
    )
    cutoff_position = schedule.place(first_missing_df).agg(F.min("position")).first()[0]
    is_selected = coalesce(col("position") < lit(cutoff_position), lit(False))
    return (
        schedule.place(ranked_df)
        .withColumn("selected", is_selected)
        .select("record.*", *RESULT_COLUMNS)
    )


def select_mix(
    docs: DataFrame, weights: Weights | DataFrame, block_size: int = 1, seed: int = SEED
) -> DataFrame:
    """Return the rows selected by ``mix_sources``, with the input schema and in no particular order.

    Only distinct (``doc_id``, ``source``) keys are scheduled. Rows with the same key, using null-safe equality, count
    once and are kept or dropped together.
    """
    key_col = unique_column_name("_key", docs)
    join_key = struct("doc_id", "source").alias(key_col)
    scheduled_df = mix_sources(
        docs.select("doc_id", "source").distinct(), weights, block_size, seed
    )
    unselected_keys = KeyedTable(
        materialize(scheduled_df.filter(~col("selected")).select(join_key)), [key_col]
    )
    return unselected_keys.remove(docs.select("*", join_key)).drop(key_col)


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, boost: float = 1.5
) -> DataFrame:
    """Compute a temperature-scaled ``weight`` per ``source``, proportional to its row count raised to ``exponent``.

    Each weight is capped at ``boost`` times the source's fraction of the rows so that a small source does not end the
    mix early. The excess is redistributed so that the weights sum to 1. Every non-empty source gets a positive weight.
    """
    if boost < 1:
        raise ValueError("Weights cannot add up to 1 with a boost below 1.")
    sizes_df = materialize(
        docs.groupBy(col("source").cast("string").alias("source")).agg(
            F.count("*").alias("rows")
        )
    )
    # Safe to collect: n rows yield fewer than sqrt(2 n) distinct source sizes, regardless of the number of sources.
    size_histogram = dict(sizes_df.groupBy("rows").count().collect())
    max_weight_per_row = boost / max(
        1, sum(size * count for size, count in size_histogram.items())
    )
    uncapped_weight = F.pow("rows", float(exponent)) * _tempering_scale(
        size_histogram, exponent, max_weight_per_row
    )
    return sizes_df.select(
        "source",
        least(uncapped_weight, col("rows") * max_weight_per_row).alias("weight"),
    )


def to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """Convert the positive weights to the smallest integers with the same ratio."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    exact_weights = {
        source: Fraction(str(weight))
        for source, weight in weights.items()
        if weight > 0
    }
    total_weight = sum(exact_weights.values())
    period = min(
        math.lcm(
            *[(weight / total_weight).denominator for weight in exact_weights.values()]
        ),
        MAX_PERIOD,
    )
    return {
        source: max(1, round(period * weight / total_weight))
        for source, weight in exact_weights.items()
    }


def _tempering_scale(
    size_histogram: Mapping[int, int], exponent: float, max_weight_per_row: float
) -> float:
    """Find the factor for ``size ** exponent`` that makes the capped weights sum to 1, given source counts by size."""
    sizes = sorted(size_histogram, key=lambda size: (size ** (1 - exponent), size))
    suffix_sums = list(
        accumulate(size_histogram[size] * size**exponent for size in reversed(sizes))
    )
    remaining_weight = scale = 1.0
    for size, suffix_sum in zip(sizes, reversed(suffix_sums)):
        scale = remaining_weight / suffix_sum
        if scale * size**exponent <= max_weight_per_row * size:
            break
        remaining_weight -= size_histogram[size] * size * max_weight_per_row
    return scale


def _shuffle_lanes(docs: DataFrame, lane: Column, seed: int) -> DataFrame:
    """Pack each row into a ``record`` struct and add a global row ``number``, ordered by ``lane`` and then randomly."""
    records_df = docs.drop(*RESULT_COLUMNS).select(
        struct("*").alias("record"),
        lane.alias("lane"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
    )
    return with_row_number(records_df, ["lane", "draw"], "number")


def _mix_by_weight_table(
    docs: DataFrame, weights_df: DataFrame, block_size: int, seed: int
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe and sort nulls last.
    lane = struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("name")
    )
    numbered_df = _shuffle_lanes(docs, lane, seed)
    sizes_df = materialize(
        numbered_df.groupBy("lane").agg(
            F.min("number").alias("first"), F.count("*").alias("rows")
        )
    )
    lanes_df = materialize(
        weights_df.select(lane.alias("lane"), "weight")
        .join(sizes_df, "lane", "left")
        .fillna(0, "rows")
    )
    scheduled_df = materialize(
        assign_slots(_build_lane_blocks(lanes_df, block_size), ["deadline", "lane"])
    )
    cutoff_slot = scheduled_df.filter(col("rows") == 0).agg(F.min("slot")).first()[0]
    blocks_df = with_running_totals(scheduled_df, [], col("slot"), ["rows"])

    rank = col("number") - col("first")
    records_df = (
        KeyedTable(sizes_df.drop("rows"), ["lane"])
        .attach(numbered_df)
        .withColumn("block", integer_divide(rank, block_size))
    )
    result_cols = {
        "position": col("running_rows") - col("rows") + rank % block_size,
        "selected": coalesce(col("slot") < lit(cutoff_slot), lit(False)),
    }
    return (
        records_df.join(blocks_df, ["lane", "block"], "left")
        .withColumns(result_cols)
        .select("record.*", *RESULT_COLUMNS)
    )


def _build_lane_blocks(lanes_df: DataFrame, block_size: int) -> DataFrame:
    """Generate the blocks of each lane with a positive ``weight``, plus an empty sentinel block marking its end."""
    weight = col("weight").cast("double")
    min_weight, max_weight = (
        lanes_df.agg(F.min(weight), F.max(weight)).fillna(0).first()
    )
    if not 0 <= min_weight <= max_weight < math.inf:
        raise ValueError("Weights must be finite and not negative.")
    # Scale the weights to 62-bit integers by a power of two so that releases and deadlines are exact.
    share = ceil(weight * 2.0 ** (62 - math.frexp(max_weight)[1])).cast("decimal(38,0)")
    last_block = integer_divide(col("rows") + block_size - 1, block_size)
    lanes_df = lanes_df.filter(weight > 0).withColumns(
        {"share": share, "last": last_block}
    )
    total_shares = lit(lanes_df.agg(F.sum("share")).first()[0]).cast("decimal(38,0)")

    share = col("share")
    start = col("start")
    block = col("block")
    num_partitions = int(lanes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = lanes_df.withColumn(
        "start", explode(sequence(lit(0), "last", lit(_BLOCKS_PER_RUN)))
    )
    block_indices = sequence(start, least(start + _BLOCKS_PER_RUN - 1, "last"))
    blocks_df = chunks_df.repartition(num_partitions, "lane", "start").withColumn(
        "block", explode(block_indices)
    )
    return blocks_df.select(
        "lane",
        "block",
        greatest(
            lit(0), least(lit(block_size), col("rows") - block * block_size)
        ).alias("rows"),
        (share.cast("double") / total_shares.cast("double")).alias("target_weight"),
        integer_divide(block * total_shares, share).alias("release"),
        integer_divide((block + 1) * total_shares + share - 1, share).alias("deadline"),
    )


class _PfairSchedule:
    """Periodic Pfair schedule for sources with integer shares. A source's ``lane`` is its index in ``shares``."""

    def __init__(self, spark: SparkSession, shares: list[int], block_size: int):
        self.shares = constant(shares, "array<bigint>")
        self.period = sum(shares)
        self.block_rows = block_size
        initial_state = struct(
            constant([0] * len(shares), "array<bigint>").alias("served"),
            constant([], "array<struct<deadline:bigint,lane:int,turn:bigint>>").alias(
                "order"
            ),
        )
        order = aggregate(index_range(lit(self.period)), initial_state, self._serve)[
            "order"
        ]
        slots_df = spark.range(1, numPartitions=1).select(
            posexplode(order).alias("slot_in_period", "served")
        )
        self.turns = materialize(
            slots_df.select("served.lane", "served.turn", "slot_in_period")
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the schedule columns to rows that have a ``lane`` and a zero-based ``rank`` within that lane."""
        share = get(self.shares, col("lane"))
        block = integer_divide(col("rank"), lit(self.block_rows))
        slot = integer_divide(block, share) * self.period + col("slot_in_period")
        # Safe to broadcast: the lookup table has one row per slot in a period, regardless of corpus size.
        joined_df = df.withColumn("turn", block % share).join(
            broadcast(self.turns), ["lane", "turn"], "left"
        )
        return joined_df.withColumns(
            {
                "target_weight": try_divide(share, lit(self.period)),
                "block": block,
                "release": self._release(block, share),
                "deadline": self._deadline(block, share),
                "slot": slot,
                "position": slot * self.block_rows + col("rank") % self.block_rows,
            }
        )

    def _release(self, block: Column, share: Column) -> Column:
        return integer_divide(block * self.period, share)

    def _deadline(self, block: Column, share: Column) -> Column:
        return integer_divide((block + 1) * self.period + share - 1, share)

    def _serve(self, state: Column, slot: Column) -> Column:
        """Assign one slot to the released block with the earliest deadline."""

        def build_candidate(block: Column, lane: Column) -> Column:
            deadline = self._deadline(block, self.shares[lane]).alias("deadline")
            is_released = self._release(block, self.shares[lane]) <= slot
            return when(
                is_released, struct(deadline, lane.alias("lane"), block.alias("turn"))
            )

        def update_state(next_block: Column) -> Column:
            served_counts = transform(
                state["served"],
                lambda count, lane: count + (lane == next_block["lane"]).cast("long"),
            )
            return struct(
                served_counts.alias("served"),
                array_append(state["order"], next_block).alias("order"),
            )

        return let(array_min(transform(state["served"], build_candidate)), update_state)
