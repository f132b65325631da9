"""Registry of queries and jobs by name, built from the public functions of the ``queries`` and ``jobs`` modules."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wardbook import jobs
from wardbook.deployment import Deployment
from wardbook.plans.crawl import queries as crawl
from wardbook.plans.lifecycle import queries as lifecycle
from wardbook.plans.market import queries as market
from wardbook.plans.models import queries as models
from wardbook.plans.places import queries as places
from wardbook.plans.quality import queries as quality
from wardbook.plans.warehouse import queries as warehouse
from wardbook.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]
Job = Callable[[Deployment], dict]


def all_queries() -> dict[str, Query]:
    return _get_public_functions(
        crawl, warehouse, quality, market, places, lifecycle, models, streaming
    )


def all_jobs() -> dict[str, Job]:
    return _get_public_functions(jobs)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
