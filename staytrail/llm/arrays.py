"""Array expressions that Spark lacks, built from its higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate every reference."""
    return transform(array(value), func)[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is null or not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, with an associative ``combine`` function.

    The stride doubles at each step, for O(n log n) operations. Appending to an array would copy it n times.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return let(
        values,
        lambda initial: aggregate(
            index_range(ceil(log2(size(initial)))), initial, scan_step
        ),
    )


def total(values: Column) -> Column:
    """Sum an array of integers, returning 0 for an empty array."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
