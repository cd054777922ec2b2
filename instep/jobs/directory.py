"""Discover the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from instep.jobs import (
    history,
    ingest,
    insights,
    live,
    modes,
    schemas,
    sessions,
    tables,
    timelines,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in (
            ingest,
            live,
            history,
            timelines,
            schemas,
            modes,
            tables,
            sessions,
            insights,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
