"""Helpers for operators built entirely from native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` or a loop in it references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative ``combine``.

    Each pass doubles the stride (Hillis-Steele). This takes O(n log n) steps, versus O(n^2) for repeated appends.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    max_exponent = log2(greatest(size(values), lit(1))).cast("int")
    return aggregate(sequence(lit(0), max_exponent), values, scan_step)
