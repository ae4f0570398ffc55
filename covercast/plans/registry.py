"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from covercast import plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions under ``plans`` whose first parameters are ``spark, data_dir``."""
    registry = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if inspect.isfunction(member) and member.__module__ == module_info.name:
                parameters = list(inspect.signature(member).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    registry[name] = member
    return registry
