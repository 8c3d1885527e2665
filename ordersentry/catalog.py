"""The ready-made queries by name, each a function of a session and a folder of exports."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordersentry.evaluation import queries as evaluation
from ordersentry.modeling import queries as modeling
from ordersentry.orders import queries as orders
from ordersentry.plans import queries as plans
from ordersentry.reports import queries as reports
from ordersentry.serving import queries as serving

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, orders, reports, modeling, evaluation, serving)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
