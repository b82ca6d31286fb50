"""Named queries: functions that take ``(spark, data_dir)`` and read the Parquet tables there.

Queries run operators and jobs on the standard tables; jobs publish to the session's shared
scratch directory. Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant
holds the DuckDB equivalent, and the tests compare their results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.queries import (
    approximate,
    categories,
    exports,
    features,
    prices,
    products,
    scrapes,
    streams,
    updates,
    words,
)

type Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    scrapes,
    exports,
    categories,
    prices,
    products,
    words,
    features,
    updates,
    streams,
    approximate,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
