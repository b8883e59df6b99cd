"""Discovery of the library's jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

from heliovane import plans, streaming
from heliovane.runs import Job


def discover_jobs() -> dict[str, Job]:
    """Return all public functions in ``plans`` and ``streaming`` that take ``(spark, data)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
