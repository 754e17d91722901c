"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapemill.plans import (
    analytics,
    bars,
    ingest,
    models,
    reads,
    store,
    streams,
    trades,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (bars, trades, ingest, reads, store, analytics, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
