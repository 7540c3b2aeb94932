"""Streaming ingestion of weather and pollution polls.

A poll's two responses, and their retries, can arrive arbitrarily far apart, which rules out a watermarked
stream-stream join. Each micro-batch is instead merged with the stored responses, as in :mod:`airshed.jobs.polls`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airshed.jobs.polls import apply_responses, as_one_table, by_feed
from airshed.jobs.tables import OBSERVATIONS
from airshed.sources.keyed_table import TableSpec
from airshed.streaming.runner import start
from airshed.workspace import Workspace


def ingest_polls(
    workspace: Workspace,
    weather_polls: DataFrame,
    pollution_polls: DataFrame,
    target: TableSpec = OBSERVATIONS,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream polls into an observation table. The result matches a batch ingest of all responses seen so far."""

    def process_batch(batch_df: DataFrame) -> None:
        apply_responses(workspace, *by_feed(batch_df), target)

    name = f"polls-{target.name}-v{target.version}"
    return start(
        workspace,
        name,
        as_one_table(weather_polls, pollution_polls),
        process_batch,
        interval,
    )
