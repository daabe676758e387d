"""Registry of all queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from switchcast.queries import (
    configs,
    databases,
    feeds,
    models,
    patterns,
    refresh,
    streams,
    summaries,
    traffic,
)

QUERY_MODULES = (
    refresh,
    summaries,
    databases,
    configs,
    feeds,
    traffic,
    patterns,
    models,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
