"""Discover jobs and plans by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

import feedworks.jobs
import feedworks.plans


def all_jobs() -> dict[str, Callable]:
    return _discover_entry_points(feedworks.jobs)


def all_plans() -> dict[str, Callable]:
    return _discover_entry_points(feedworks.plans)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    functions = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        takes_session = list(inspect.signature(function).parameters)[:1] == ["spark"]
        if (
            function.__module__ == module.__name__
            and takes_session
            and not name.startswith("_")
        ):
            functions[name] = function
    return functions


def _discover_entry_points(package: ModuleType) -> dict[str, Callable]:
    entry_points = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        entry_points |= get_public_functions(importlib.import_module(module_info.name))
    return dict(sorted(entry_points.items()))
