"""Catalogue of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playledger.queries.ads import audits as ad_audits
from playledger.queries.ads import loads as ad_loads
from playledger.queries.ads import reports as ad_reports
from playledger.queries.logs import reports as log_reports
from playledger.queries.logs import streams as log_streams
from playledger.queries.users import audits as user_audits
from playledger.queries.users import loads as user_loads
from playledger.queries.users import reports as user_reports

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = [
    ad_loads,
    ad_audits,
    ad_reports,
    user_loads,
    user_audits,
    user_reports,
    log_reports,
    log_streams,
]

QUERIES: dict[str, Query] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
