"""Exact arithmetic on dollar amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(total: Column, count: Column) -> Column:
    """Round ``total / count`` half away from zero, using integer math to keep large sums exact."""
    quotient = F.call_function("div", total, count)
    return quotient + F.call_function("div", (total % count) * 2, count)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values for even lengths."""
    size = F.size(values)
    lower, upper = (
        F.get(values, F.shiftright(n, 1)).cast("double") for n in (size - 1, size)
    )
    return (lower + upper) / 2
