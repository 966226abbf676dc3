"""Helpers for column expressions that use higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def running_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array.

    Uses a scan with doubling strides, since appending would copy the array for every element.
    """

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, add_stride
    )
