"""Job registry used by the CLI and schedulers to look up jobs by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("wardcast.plans", "wardcast.streaming")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a job that can be run by name."""
    _jobs[function.__name__] = function
    return function


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import the job modules and return all batch and streaming jobs, sorted by module."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda entry: entry[1].__module__))
