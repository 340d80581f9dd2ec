"""Query registry for the CLI."""

import inspect

from ebbline.queries import (
    datasets,
    features,
    metrics,
    reports,
    scoring,
    steps,
    streams,
    training,
)
from ebbline.queries.inputs import Query


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            datasets,
            features,
            training,
            scoring,
            metrics,
            reports,
            streams,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
