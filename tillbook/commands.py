"""Discover runnable commands by their ``(spark, data_dir)`` signature."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook import jobs, models, plans, streaming


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all query, job, streaming and model commands, keyed by name."""
    commands = {}
    for package in (plans, jobs, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                is_candidate = (
                    func.__module__ == module_info.name
                    and not name.startswith(("_", "read_"))
                )
                param_names = list(inspect.signature(func).parameters)
                if is_candidate and param_names[:2] == ["spark", "data_dir"]:
                    commands[name] = func
    return commands
