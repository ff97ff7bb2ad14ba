"""Ready-to-run jobs. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Jobs are thin wrappers that read input tables, supply default dates and call ``plans`` or ``streaming``.
Jobs that persist tables write to a new scratch folder unless given one. Where a job can be expressed in
plain SQL, ``sql/<job>.sql`` contains the equivalent DuckDB query, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

TOPICS = (
    "ingestion",
    "star",
    "lakehouse",
    "maintenance",
    "incremental",
    "history",
    "streams",
    "quality",
    "reports",
    "matching",
    "estimates",
    "models",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is any public function defined in a ``TOPICS`` module."""
    modules = [import_module(f"{__name__}.{module_name}") for module_name in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(job_name: str) -> str | None:
    """Return the DuckDB query equivalent to the job with its default options, or ``None`` if there is none."""
    sql_file = resources.files(__name__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
