"""Job discovery.

A job is a public function in `stocklens.plans` or `stocklens.streaming` whose only required
parameters are `spark` and `source`.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stocklens import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: member
                for name, member in members.items()
                if _is_job(member, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "source"]
