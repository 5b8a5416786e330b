"""The register of jobs that the command line offers.

A job is a function of a session and a data folder that returns a DataFrame. One that stores tables or files also
takes ``out_dir``; without it they go to a scratch folder that lasts as long as the application.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("cityledger.plans", "cityledger.streaming", "cityledger.learning")
_job_registry: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Offer a function as a job under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_job_registry)
