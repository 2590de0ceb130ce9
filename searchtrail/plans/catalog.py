"""Named query discovery for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from searchtrail.plans import (
    dashboards,
    jobs,
    learning,
    report,
    revenue,
    search_quality,
    sessions,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take `(spark, folder)`, keyed by name."""
    return {
        name: member
        for module in (
            sessions,
            report,
            jobs,
            dashboards,
            search_quality,
            revenue,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "folder"]
    }
