"""Registry of jobs by name. A job is a public function taking ``(spark, source_dir, ...)``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.analysis import (
    campaign,
    claims,
    journeys,
    people,
    revenue,
    service,
    stock,
)
from tallyhouse.bronze import jobs as bronze_jobs
from tallyhouse.gold import dimension_jobs, fact_jobs
from tallyhouse.learning import jobs as learning_jobs
from tallyhouse.marts import jobs as kpi_jobs
from tallyhouse.plans import jobs as warehouse_jobs
from tallyhouse.profiling import conventions, structure
from tallyhouse.quality import jobs as quality_jobs
from tallyhouse.silver import jobs as silver_jobs
from tallyhouse.silver import linking_jobs
from tallyhouse.streaming import attribution
from tallyhouse.streaming import jobs as streaming_jobs

_MODULES = (
    warehouse_jobs,
    bronze_jobs,
    structure,
    conventions,
    silver_jobs,
    linking_jobs,
    quality_jobs,
    dimension_jobs,
    fact_jobs,
    kpi_jobs,
    revenue,
    campaign,
    claims,
    people,
    stock,
    journeys,
    service,
    streaming_jobs,
    attribution,
    learning_jobs,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }


JOBS = discover_jobs(*_MODULES)
