"""Query discovery. A query is a function named ``<name>_query`` that takes a session and a data directory."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import skyledger

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "operators", "plans", "reports", "streaming", "models")
_SUFFIX = "_query"


def discover_queries() -> dict[str, Query]:
    """Return all queries in the library, keyed and sorted by name."""
    queries = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            [f"{skyledger.__path__[0]}/{package}"], f"skyledger.{package}."
        ):
            members = vars(importlib.import_module(module_info.name))
            queries |= {
                name.removesuffix(_SUFFIX): members[name]
                for name in members
                if name.endswith(_SUFFIX)
            }
    return dict(sorted(queries.items()))
