"""Registry of built-in queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wedgework.plans import (
    clustering,
    counting,
    degree_structure,
    edge_lists,
    estimates,
    exports,
    groups,
    history,
    learning,
    maintenance,
    mentions,
    shapes,
)

_MODULES = (
    edge_lists,
    counting,
    exports,
    maintenance,
    clustering,
    degree_structure,
    shapes,
    mentions,
    history,
    groups,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
