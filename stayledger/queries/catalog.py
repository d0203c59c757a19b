"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayledger.queries import (
    audits,
    builds,
    cleaning_steps,
    ingestion,
    learning,
    licensing,
    loading_steps,
    market,
    reviews,
    scoring_steps,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    ingestion,
    builds,
    text,
    market,
    licensing,
    reviews,
    audits,
    streams,
    learning,
)
_STEP_MODULES = (loading_steps, cleaning_steps, scoring_steps)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (*_JOB_MODULES, *_STEP_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
