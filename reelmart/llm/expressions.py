"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` in ``body``, evaluating it once per row and only if the expression is reached.

    A named column is not enough: the optimizer inlines its expression into filters and lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
