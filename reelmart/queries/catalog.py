"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.queries import (
    analytics,
    changes,
    end_to_end,
    landing,
    lookups,
    marts,
    quality,
    staging,
    star,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    landing,
    staging,
    changes,
    lookups,
    star,
    marts,
    end_to_end,
    quality,
    analytics,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
