"""Job discovery and reference SQL lookup."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from tallywick import plans

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the jobs from every module under `tallywick.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs |= jobs_in(importlib.import_module(module_info.name))
    return jobs


def jobs_in(module: ModuleType) -> dict[str, Job]:
    """Return the public functions in `module` whose first parameters are `(spark, sf_dir)`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
        and not name.startswith("_")
    }


def reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or `None` if it has no SQL equivalent."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
