"""Memoization of large column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the columns returned by ``build``, keyed by its hashable arguments and the active SparkContext.

    Each column operation makes several JVM calls, so a wide rollup takes seconds to build, and a streaming query would
    rebuild it for every micro-batch. Columns are immutable, but callers must not mutate a cached list or dict of them.
    """
    cached_build = lru_cache(maxsize=32)(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
