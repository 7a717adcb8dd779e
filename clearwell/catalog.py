"""Registry of built-in queries. Each takes a Spark session and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clearwell.analysis import queries as analysis
from clearwell.models import queries as models
from clearwell.operators import queries as operators
from clearwell.plans import queries as plans
from clearwell.reports import queries as reports
from clearwell.sources import queries as sources

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (plans, sources, operators, reports, analysis, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
