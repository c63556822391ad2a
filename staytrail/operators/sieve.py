"""A bounded-size Bloom filter that drops most non-matching rows before a shuffle join."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from staytrail.functions.naming import unique_column_name
from staytrail.operators.lineage import materialize

_BITS_PER_KEY = 3

# A broadcast row costs several times the 8 bytes of a cell, so pack 2 ** _PAGE_BITS cells into each row.
_PAGE_BITS = 4


class BloomFilter:
    """A blocked Bloom filter over a table's keys, stored as a DataFrame of 64-bit blocks (cells).

    Its size is capped at ``2 ** cell_bits`` cells, in pages of 16, regardless of key count, so it can be broadcast.
    There are no false negatives. At the default size, the false positive rate is about 1% with five million keys and
    25% with twenty million. Key columns must have the same names and types on both sides.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], cell_bits: int = 20):
        key_hash = xxhash64(*keys)
        cell_index = shiftrightunsigned(key_hash, 64 - cell_bits)
        self._page = shiftright(cell_index, _PAGE_BITS)
        self._slot = cell_index.bitwiseAND(2**_PAGE_BITS - 1).cast("int")
        bit_positions = [
            shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
            for index in range(_BITS_PER_KEY)
        ]
        one = lit(1).cast("long")
        bits = [call_function("shiftleft", one, position) for position in bit_positions]
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        key_masks = table.select(
            self._page.alias("page"), self._slot.alias("slot"), self._mask.alias("mask")
        )
        cells_sql = ", ".join(
            f"bit_or(if(slot = {slot}, mask, 0L))" for slot in range(2**_PAGE_BITS)
        )
        self._pages = materialize(
            key_masks.groupBy("page").agg(expr(f"array({cells_sql})").alias("cells"))
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the table, including false positives."""
        return self._join(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, whose key is definitely not in the table."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        page = unique_column_name("_page", df)
        cells = unique_column_name("_cells", df)
        may_match = (self._page == col(page)) & (
            self._mask.bitwiseAND(bitwise_not(get(cells, self._slot))) == 0
        )
        return df.join(broadcast(self._pages.toDF(page, cells)), may_match, how)
