"""Registry of reports and jobs: public `(spark, source, ...) -> DataFrame` functions by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "jobs", "streaming", "learning", "recipes")


def queries() -> dict[str, Callable[..., DataFrame]]:
    registry = {}
    for package in (import_module(f"horma.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if _is_query(member) and member.__module__ == module_info.name:
                    registry[name] = member
    return registry


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation is DataFrame
