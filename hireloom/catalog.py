"""Discovery of named queries and tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from hireloom import learning, plans, streaming
from hireloom.sources.tables import Table


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function that takes ``(spark, data_dir)``, keyed by name."""
    public_functions = [
        member
        for member in _iter_module_members()
        if inspect.isfunction(member) and not member.__name__.startswith("_")
    ]
    return {
        func.__name__: func
        for func in public_functions
        if list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def tables() -> dict[str, Table]:
    """Return every table that a job or stream reads or writes, keyed by name."""
    return {
        member.name: member
        for member in _iter_module_members()
        if isinstance(member, Table)
    }


def _iter_module_members() -> Iterator[object]:
    for package in (plans, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield from vars(importlib.import_module(module.name)).values()
