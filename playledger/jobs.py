"""Registry of jobs by name, used by the CLI and schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playledger import streaming
from playledger.plans import (
    catalog,
    discovery,
    feeds,
    listening,
    loads,
    models,
    rankings,
    steps,
)

JOB_MODULES = (
    loads,
    feeds,
    streaming,
    rankings,
    catalog,
    listening,
    discovery,
    models,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
