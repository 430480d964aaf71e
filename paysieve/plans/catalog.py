"""Registry of all runnable queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from paysieve.plans import (
    audits,
    estimates,
    messages,
    metrics,
    profiles,
    reports,
    screening,
    streams,
    tuning,
)

QUERY_MODULES = (
    screening,
    messages,
    streams,
    reports,
    metrics,
    audits,
    tuning,
    profiles,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(member).parameters
}
