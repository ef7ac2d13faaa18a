"""Built-in jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

A job never modifies its input directory. Any tables or files it writes go to a new directory under
``spark.checkpoint.dir``, and it returns the data read back from there. See ``inputs`` for the config
keys that override the year range or a table's path.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans import (
    blocs,
    dashboard,
    distributions,
    ingest,
    models,
    panel,
    quality,
    rankings,
    revisions,
    streams,
    trends,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    ingest,
    panel,
    quality,
    revisions,
    trends,
    blocs,
    rankings,
    dashboard,
    distributions,
    models,
    streams,
)


def discover_plans() -> dict[str, Plan]:
    """Return all jobs keyed by name. A job is any public function defined in one of ``PLAN_MODULES``."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
