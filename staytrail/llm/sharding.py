"""A two-pass external shuffle of a corpus into equal-sized shards.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation (Rao 1961, Sandelius 1962), which
is split into equal contiguous shards. Records cross the network once and are never globally sorted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from staytrail.llm.hashing import random_bits
from staytrail.names import SEED
from staytrail.operators.joins import KeyedTable, size_in_bytes
from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import with_row_number, with_running_totals

BUCKET_BYTES = 16 * 2**20


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based position within its shard.

    Shard sizes differ by at most one row. The order depends on the rows, ``seed`` and ``bucket_bytes`` but not on the
    input partitioning, so task retries are deterministic. Each task needs about four times ``bucket_bytes`` of memory.

    Every row is assigned, including rows with a null id or a null, empty or very long text. Duplicate texts and rows
    are distributed like any others, however many there are. Empty input produces no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    docs = docs.drop("shard", "slot")
    records, sizes = _with_random_draws(docs, seed)
    row_count, total_bytes = sizes.agg(count("*"), F.sum("bytes")).first()
    num_buckets = max(1, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = pmod("draw", lit(num_buckets)).cast("int").alias("bucket")

    bucket_counts = (
        sizes.groupBy(bucket).agg(count("*").alias("rows")).withColumn("corpus", lit(0))
    )
    bucket_offsets = with_running_totals(
        bucket_counts, ["corpus"], col("bucket"), ["rows"]
    ).select("bucket", (col("running_rows") - col("rows")).alias("start"))

    def shuffle_bucket(bucket_records: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        bucket_id = bucket_offset["bucket"][0].as_py()
        start = bucket_offset["start"][0].as_py()
        # Input order is nondeterministic. Sort by draw so every task attempt shuffles from the same initial order.
        order = fisher_yates(
            np.argsort(bucket_records["draw"].to_numpy()).tolist(), seed, bucket_id
        )
        shard, slot = _assign_shard_slots(
            start + np.arange(len(order)), row_count, num_shards
        )
        return pa.table(
            {
                "record": bucket_records["record"].take(order),
                "shard": shard,
                "slot": slot,
            }
        )

    def group_by_bucket(df: DataFrame):
        return df.repartitionById(num_buckets, "bucket").groupBy("bucket")

    schema = (
        StructType()
        .add("record", docs.schema)
        .add("shard", "integer")
        .add("slot", "long")
    )
    sharded_df = (
        group_by_bucket(records.select("*", bucket))
        .cogroup(group_by_bucket(bucket_offsets))
        .applyInArrow(shuffle_bucket, schema)
    )
    return sharded_df.select("record.*", "shard", "slot")


def write_shards(
    docs: DataFrame,
    output_path: str,
    num_shards: int,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to the new directory ``output_path`` and read it back.

    Each shard is a ``shard=<n>`` partition with one Parquet file per bucket. Reading the files in part-number order
    yields the shard's rows in slot order.
    """
    sharded_df = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_path)


def fisher_yates(items: list, *seed: int) -> list:
    """Shuffle ``items`` in place, with every permutation equally likely, and return the list."""
    swap_indices = random_bits(len(items), *seed) % np.arange(
        1, len(items) + 1, dtype=np.uint64
    )
    for i, j in reversed(list(enumerate(swap_indices.tolist()))):
        items[i], items[j] = items[j], items[i]
    return items


def _with_random_draws(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return each row as a ``record`` with its own random ``draw``, and a table of draws and sizes in ``bytes``."""

    def compute_sizes(df: DataFrame) -> DataFrame:
        return materialize(
            df.select("draw", size_in_bytes(col("record"), docs.schema).alias("bytes"))
        )

    records = docs.select(
        struct("*").alias("record"), xxhash64(lit(seed), "doc_id", "text").alias("draw")
    )
    sizes = compute_sizes(records)
    duplicate_keys = KeyedTable(
        materialize(
            sizes.groupBy("draw").count().filter(col("count") > 1).drop("count")
        ),
        ["draw"],
    )
    if duplicate_keys.is_empty:
        return records, sizes
    # Duplicate rows would all hash to one bucket, so salt them with a row number and rehash.
    duplicates_df = with_row_number(duplicate_keys.keep(records), ["draw"], "copy")
    records = duplicate_keys.remove(records).union(
        duplicates_df.select("record", xxhash64("draw", "copy"))
    )
    return records, compute_sizes(records)


def _assign_shard_slots(
    positions: np.ndarray, row_count: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global positions among ``row_count`` rows to shards and slots. The first shards take the remainder."""
    shard_ids = np.arange(num_shards)
    shard_offsets = shard_ids * (row_count // num_shards) + np.minimum(
        shard_ids, row_count % num_shards
    )
    shard = np.searchsorted(shard_offsets, positions, side="right") - 1
    return shard.astype(np.int32), positions - shard_offsets[shard]
