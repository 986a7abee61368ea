"""Helpers to avoid rebuilding or re-evaluating expensive expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

T = TypeVar("T")


def pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown through a column without changing its value.

    Use only as a top-level expression in ``select`` or ``withColumn``. The optimizer pushes
    filters, including null checks inferred from joins, below a projection by inlining the column's
    expression into each one. It does not do so through a generator.
    """
    return F.explode(F.array(column))


def cache_per_context(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a column-building function per SparkContext.

    Every step of building a column is a call into the JVM, which adds up for large expressions.
    """
    cached_build = lru_cache(maxsize=16)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
