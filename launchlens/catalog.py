"""Registry of named queries from all packages, for use in the CLI and notebooks."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from launchlens.analytics import queries as analytics
from launchlens.models import queries as models
from launchlens.operators import queries as core
from launchlens.plans import queries as jobs
from launchlens.quality import queries as quality
from launchlens.steps import cohorts, dashboard, ingest, publishing
from launchlens.streaming import queries as streams

_MODULES = (
    core,
    jobs,
    streams,
    quality,
    analytics,
    models,
    ingest,
    cohorts,
    dashboard,
    publishing,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession and the input directory."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
