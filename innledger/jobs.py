"""Job discovery for the CLI and schedulers.

A job is any public function in :mod:`innledger.plans` or :mod:`innledger.streaming` that takes
``(spark, source, ...)`` and returns a DataFrame. New jobs do not need to be registered.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from innledger import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        not func.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by function name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module in walk_packages(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(module.name), inspect.isfunction)
            jobs |= {
                name: f
                for name, f in members
                if f.__module__ == module.name and _is_job(f)
            }
    return jobs
