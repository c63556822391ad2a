"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from staytrail.functions.literals import constant
from staytrail.functions.naming import quoted_columns, unique_column_name
from staytrail.operators.sieve import BloomFilter

BROADCAST_THRESHOLD_BYTES = 64 * 2**20

# Keys with more than this share of the rows are salted. At most 1 / share keys can qualify.
HOT_KEY_SHARE = 0.001

# Number of salt buckets per key in a streaming join.
STREAM_SALT_BUCKETS = 32

# Lookup tables with up to this many entries are inlined as a map literal, which avoids a join.
MAX_INLINE_ENTRIES = 128


class KeyedTable:
    """A table with one row per key that can be joined to DataFrames of any size and skew.

    The table's size is estimated once. If it fits in ``broadcast_bytes``, it is broadcast to avoid a shuffle.
    Otherwise both sides are shuffled, with hot keys salted across all partitions; ``match``, ``keep`` and ``remove``
    then shuffle only the rows that pass a Bloom filter on the join keys. The table is read more than once, so it
    should be stored or materialized.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self.table = table
        self.keys = list(keys)
        self.broadcast_bytes = broadcast_bytes

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join: return all rows with the table's non-key columns added, which are null for unmatched rows."""
        return self._join(df, "left").select(
            *quoted_columns(df), *quoted_columns(self.table.drop(*self.keys))
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Inner join: return the rows whose key is in the table, with the table's non-key columns added."""
        matched = self._join(
            self._sieve.passing(df) if self._sifts(df) else df, "inner"
        )
        return matched.select(
            *quoted_columns(df), *quoted_columns(self.table.drop(*self.keys))
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Left semi join: return the rows whose key is in the table."""
        matched = self._join(
            self._sieve.passing(df) if self._sifts(df) else df, "left_semi"
        )
        return matched.select(*quoted_columns(df))

    def remove(self, df: DataFrame) -> DataFrame:
        """Left anti join: return the rows whose key is not in the table."""
        if not self._sifts(df):
            return self._join(df, "left_anti").select(*quoted_columns(df))
        candidates = self._sieve.passing(df)
        return self._sieve.failing(df).union(
            self._join(candidates, "left_anti").select(*quoted_columns(df))
        )

    @property
    def is_empty(self) -> bool:
        return self._bytes == 0

    @cached_property
    def _bytes(self) -> int:
        return (
            self.table.agg(
                F.sum(size_in_bytes(struct("*"), self.table.schema))
            ).first()[0]
            or 0
        )

    @property
    def _fits(self) -> bool:
        can_broadcast = not self.table.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return can_broadcast and self._bytes <= self.broadcast_bytes

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self.table, self.keys)

    def _sifts(self, df: DataFrame) -> bool:
        # The Bloom filter needs matching key types: equal keys of different types join, but hash differently.
        return (
            not self._fits
            and df.select(*self.keys).dtypes == self.table.select(*self.keys).dtypes
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._fits:
            return df.join(broadcast(self.table), self.keys, how)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if df.isStreaming:
            # Hot keys cannot be detected in advance on a stream, so salt every key.
            salt_buckets = lit(min(num_partitions, STREAM_SALT_BUCKETS))
        else:
            # Hashing maps each composite or null key to a single value. False positive hot keys are harmless.
            key_hash = xxhash64(*self.keys)
            hot_hashes = (
                df.select(key_hash.alias("key"))
                .freqItems(["key"], HOT_KEY_SHARE)
                .first()[0]
            )
            cast_key_hash = xxhash64(
                *[
                    col(name).try_cast(dtype)
                    for name, dtype in df.select(*self.keys).dtypes
                ]
            )
            salt_buckets = when(
                cast_key_hash.isin(hot_hashes), num_partitions
            ).otherwise(1)
        # Salt by input partition ID, which spreads even identical rows and is stable across task retries.
        salt_col = unique_column_name("_salt", df, self.table)
        salted = df.withColumn(salt_col, spark_partition_id() % salt_buckets)
        replicated = self.table.withColumn(
            salt_col, explode(sequence(lit(0), salt_buckets - 1))
        )
        return salted.join(replicated, [*self.keys, salt_col], how)


class LookupTable:
    """A lookup table with two string columns: a unique key and the value it maps to."""

    def __init__(self, table: DataFrame, inline_entries: int = MAX_INLINE_ENTRIES):
        self.table = table
        self.inline_entries = inline_entries

    def translate(
        self, df: DataFrame, lookup_key: Column, output_col: str
    ) -> DataFrame:
        """Add the new column ``output_col`` with the value for ``lookup_key``, or null if there is no match."""
        if self._inline is not None:
            return df.withColumn(output_col, try_element_at(self._inline, lookup_key))
        keyed_table = KeyedTable(self.table.toDF("_term", output_col), ["_term"])
        return keyed_table.attach(df.withColumn("_term", lookup_key)).drop("_term")

    @cached_property
    def _inline(self) -> Column | None:
        entries = self.table.take(self.inline_entries + 1)
        return (
            constant(dict(entries), "map<string,string>")
            if len(entries) <= self.inline_entries
            else None
        )


def size_in_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size in bytes of a value within a row."""
    if isinstance(dtype, StructType):
        size = sum(
            (size_in_bytes(value[field.name], field.dataType) for field in dtype),
            lit(8),
        )
    elif isinstance(dtype, MapType):
        keys_size = size_in_bytes(map_keys(value), ArrayType(dtype.keyType))
        size = keys_size + size_in_bytes(map_values(value), ArrayType(dtype.valueType))
    elif isinstance(dtype, ArrayType):
        size = aggregate(
            value,
            lit(8),
            lambda total, element: total + size_in_bytes(element, dtype.elementType),
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        size = octet_length(value)
    else:
        return lit(8)
    return 8 + coalesce(size, lit(0))
