"""Approximate nearest neighbour search over encoded visitors in O(n log n) time.

Visitors are sorted along several randomly shifted Z-order curves, which tend to keep nearby points close together
(Liao, Lopez and Leutenegger, ICDE 2001). Each curve is split into fixed-size blocks, each block is searched exactly,
and the closest candidates across all curves are kept for each visitor. Blocks are assigned by row number rather than
by value, so many identical feature vectors fill more blocks instead of causing skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)

from staytrail.features.encoding import Encoding
from staytrail.functions.matrices import to_matrix
from staytrail.names import SEED, USER
from staytrail.operators.concurrency import task_count
from staytrail.operators.ordering import with_row_number

NEIGHBOURS = 5
BLOCK_SIZE = 1024

# The sort key is grid cell, then categories, then position within the cell. Cells are a few times wider than the
# distance added by a category mismatch, so categories only affect the order of visitors that are otherwise close.
_CELL_WIDTH = 8.0
_BITS_IN_CELL = 24

# Number of query rows processed at a time within a block, so that their distance matrix fits in the CPU cache.
_CHUNK_ROWS = 32


def nearest_neighbours(
    df: DataFrame,
    encoding: Encoding,
    k: int = NEIGHBOURS,
    block_size: int = BLOCK_SIZE,
    size: int | None = None,
) -> DataFrame:
    """Return each visitor's ``k`` approximate nearest neighbours (all others if fewer exist) with exact distances.

    ``df`` is scanned several times, so it should be stored or materialized. Pass its row count as ``size`` if known.
    """
    # Each category sorts first on one curve. An extra curve ignores categories to handle rare combinations.
    num_curves = len(encoding.categories) + 1
    if block_size < num_curves * (k + 1):
        raise ValueError(
            f"Blocks of {block_size} are too small to find {k} neighbours."
        )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block.sort_by("position"), k)

    points = encoding.encode(df).select(USER, "indicators", "values")
    # A visitor is in one block per curve, so this set never holds more than ``num_curves * k`` candidates.
    candidates = collect_set(struct("distance", "neighbour_user_id"))
    return (
        _assign_blocks(
            points, df.count() if size is None else size, num_curves, block_size
        )
        .groupBy("curve", "block")
        .applyInArrow(
            search, f"{USER} string, neighbour_user_id string, distance double"
        )
        .groupBy(USER)
        .agg(F.slice(sort_array(candidates), 1, k).alias("nearest"))
        .select(USER, posexplode("nearest").alias("at", "found"))
        .select(
            USER,
            (col("at") + 1).alias("neighbour_rank"),
            "found.neighbour_user_id",
            "found.distance",
        )
    )


def _assign_blocks(
    points: DataFrame, size: int, num_curves: int, block_size: int
) -> DataFrame:
    """Return one row per point and ``curve``, with the point's ``position`` and ``block`` on that curve."""

    @arrow_udf("array<binary>")
    def curve_keys(indicators: pa.Array, values: pa.Array) -> pa.Array:
        keys = [
            _curve_keys(to_matrix(indicators), to_matrix(values), curve)
            for curve in range(num_curves)
        ]
        return pa.array(zip(*keys, strict=True), pa.list_(pa.binary()))

    keyed_points = points.select(
        "*", posexplode_outer(curve_keys("indicators", "values")).alias("curve", "key")
    )
    curve = col("curve").cast("long")
    num_blocks = max(size // block_size, 1)
    # Block boundaries are staggered across curves. The last block takes the remainder to avoid undersized blocks.
    offset = col("position") - 1 - curve * size + curve * (block_size // num_curves)
    block = least(floor(offset / block_size), lit(num_blocks - 1))
    return (
        with_row_number(keyed_points, ["curve", "key", USER], "position")
        .select(*points.columns, "position", "curve", block.alias("block"))
        .repartition(
            task_count(num_curves * size, rows_per_task=4 * block_size),
            "curve",
            "block",
        )
    )


def _curve_keys(indicators: np.ndarray, values: np.ndarray, curve: int) -> list[bytes]:
    num_rows, num_dims = values.shape
    shift = np.random.default_rng([SEED, curve]).integers(2**61, 2**62, num_dims)
    grid = (
        np.floor(
            np.clip(values / _CELL_WIDTH * 2**_BITS_IN_CELL, -(2.0**60), 2.0**60)
        ).astype(np.int64)
        + shift
    )
    planes = (
        np.unpackbits(_to_big_endian_bytes(grid), axis=1)
        .reshape(num_rows, num_dims, 64)
        .transpose(0, 2, 1)
    )
    cell, in_cell = (
        np.packbits(bits.reshape(num_rows, -1), axis=1)
        for bits in np.split(planes, [-_BITS_IN_CELL], 1)
    )
    categories = (
        [_to_big_endian_bytes(np.roll(indicators, -curve, axis=1))]
        if curve < indicators.shape[1]
        else []
    )
    return [key.tobytes() for key in np.hstack([cell, *categories, in_cell])]


def _to_big_endian_bytes(numbers: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(numbers, numbers.dtype.newbyteorder(">")).view(np.uint8)


def _search_block(block: pa.Table, k: int) -> pa.Table:
    size, ids = block.num_rows, block[USER]
    # Skip columns that are constant within the block, since they do not affect any distance.
    values, indicators = (
        [column.copy() for column in to_matrix(block[name]).T if np.ptp(column) != 0]
        for name in ("values", "indicators")
    )
    num_neighbours = min(k, size - 1)
    top_k = np.zeros((size, num_neighbours), int)
    distances = np.zeros((size, num_neighbours))
    for start in range(0, size, _CHUNK_ROWS):
        chunk = np.arange(start, min(start + _CHUNK_ROWS, size))
        sq_distances = _squared_distances(values, indicators, chunk, size)
        top_k[chunk] = np.argpartition(sq_distances, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        distances[chunk] = np.sqrt(
            np.take_along_axis(sq_distances, top_k[chunk], axis=1)
        )
    src = np.repeat(np.arange(size), num_neighbours)
    return pa.table(
        {
            USER: ids.take(src),
            "neighbour_user_id": ids.take(top_k.ravel()),
            "distance": distances.ravel(),
        }
    )


def _squared_distances(
    values: list[np.ndarray], indicators: list[np.ndarray], chunk: np.ndarray, size: int
) -> np.ndarray:
    """Compute squared distances from the rows in ``chunk`` to all ``size`` block rows. Self-distances are infinite."""
    sq_distances, diffs = np.zeros((2, len(chunk), size))
    for value in values:
        sq_distances += np.square(
            np.subtract(value[chunk, None], value, out=diffs), out=diffs
        )
    indicator_mismatches = np.zeros(sq_distances.shape, np.int16)
    for index in indicators:
        is_set = (index >= 0).astype(np.int16)
        indicator_mismatches += (index[chunk, None] != index) * (
            is_set[chunk, None] + is_set
        )
    sq_distances += indicator_mismatches
    sq_distances[np.arange(len(chunk)), chunk] = np.inf
    return sq_distances
