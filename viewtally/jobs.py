"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "viewtally.plans",
    "viewtally.reports",
    "viewtally.streaming",
    "viewtally.models",
)


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all job packages, keyed by name."""
    return find_jobs_in_modules(
        import_module(module.name)
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
    )


def find_jobs_in_modules(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
