"""Discover the library's jobs: public functions whose only required parameters are `spark` and `data_dir`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tellerlake import models, plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), _is_job
            ):
                if function.__module__ == module.name and not name.startswith("_"):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
