"""Registry of jobs by name, built from the public functions in each ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from policybook.governance import queries as governance
from policybook.incremental import queries as incremental
from policybook.metrics import queries as metrics
from policybook.models import queries as models
from policybook.plans import queries as plans
from policybook.quality import queries as quality
from policybook.reports import queries as reports
from policybook.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        plans,
        metrics,
        reports,
        quality,
        incremental,
        streaming,
        models,
        governance,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
