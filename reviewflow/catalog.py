"""Registry of the library's jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewflow.plans import (
    application,
    balance,
    cascade,
    cleaning,
    comparison,
    evaluation,
    features,
    ingest,
    replies,
    text,
    training,
    upkeep,
    vocabulary,
)
from reviewflow.streaming import cascade as streaming_cascade
from reviewflow.streaming import ingest as streaming_ingest
from reviewflow.streaming import monitoring, scoring

# Listed in pipeline order.
_JOB_MODULES = (
    application,
    ingest,
    cleaning,
    text,
    balance,
    features,
    vocabulary,
    training,
    evaluation,
    cascade,
    replies,
    comparison,
    upkeep,
    streaming_ingest,
    scoring,
    streaming_cascade,
    monitoring,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job modules that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and _is_job(name, function)
    }


def _is_job(name: str, function: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(function):
        return False
    signature = inspect.signature(function)
    return "spark" in signature.parameters and signature.return_annotation is DataFrame
