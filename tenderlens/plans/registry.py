"""Job registry used by the CLI to look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tenderlens.plans import (
    dataset,
    integrity,
    listings,
    matching,
    models,
    pages,
    reports,
    streams,
)

_MODULES = (listings, pages, matching, dataset, reports, integrity, streams, models)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark`` first, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }
