"""Discovery of the jobs that run on a directory of tables, and of their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "mirroring",
    "recovery",
    "audit",
    "monitoring",
    "capacity",
    "streaming",
    "models",
)


def _is_table_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions whose required parameters are exactly ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"logmirror.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(
                    importlib.import_module(module_info.name), _is_table_job
                )
            )
    return jobs


def sql_definitions() -> dict[str, str]:
    """Return the reference DuckDB SQL that the tests compare job results against, keyed by job name."""
    folders = (resources.files(f"logmirror.{name}") / "sql" for name in JOB_PACKAGES)
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }
