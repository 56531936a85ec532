"""Registry of named queries from each package's ``queries`` module. Each takes a SparkSession and a dataset path."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sectorpulse.models import queries as models
from sectorpulse.operators import queries as operators
from sectorpulse.plans import queries as plans
from sectorpulse.quality import queries as quality
from sectorpulse.reports import queries as reports
from sectorpulse.sources import queries as sources
from sectorpulse.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, operators, plans, reports, quality, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
