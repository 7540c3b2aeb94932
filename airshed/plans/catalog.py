"""Registry of all named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.plans import (
    datasets,
    evaluation,
    features,
    feeds,
    outlook,
    statistics,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        feeds,
        datasets,
        features,
        statistics,
        outlook,
        training,
        evaluation,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
