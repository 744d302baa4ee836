"""Registry of batch jobs by name. Each takes a session and a raw data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.incremental import jobs as incremental
from tillhouse.models import jobs as models
from tillhouse.quality import jobs as quality
from tillhouse.reports.customers import jobs as customers
from tillhouse.reports.estimates import jobs as estimates
from tillhouse.reports.inventory import jobs as inventory
from tillhouse.reports.marketing import jobs as marketing
from tillhouse.reports.sales import jobs as sales
from tillhouse.reports.support import jobs as support
from tillhouse.reports.web import jobs as web
from tillhouse.sources import jobs as sources
from tillhouse.transform import jobs as transform
from tillhouse.warehouse import jobs as warehouse

_MODULES = (
    sources,
    transform,
    warehouse,
    quality,
    incremental,
    sales,
    inventory,
    marketing,
    web,
    customers,
    support,
    estimates,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
