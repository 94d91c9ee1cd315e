"""Built-in jobs that run on a directory of extracts. Each takes ``(spark, data_dir)``.

A job reads full tables from ``data_dir`` (see ``extracts``), writes any data to a new directory
under ``spark.checkpoint.dir``, and returns its result as a DataFrame. Where the result can be
specified exactly, ``sql/`` contains a reference DuckDB query that the tests compare the job against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all jobs in this package and return them keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, prefix=f"{__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = function
    return jobs
