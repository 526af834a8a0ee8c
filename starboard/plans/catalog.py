"""Named query discovery for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starboard.plans import (
    categories,
    cleaning,
    features,
    history,
    ingest,
    lines,
    live,
    merging,
    quality,
    ratings,
    scoring,
    sentiment,
    text,
    users,
)

_QUERY_MODULES = (
    ingest,
    cleaning,
    quality,
    ratings,
    history,
    categories,
    features,
    scoring,
    text,
    sentiment,
    users,
    lines,
    merging,
    live,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
