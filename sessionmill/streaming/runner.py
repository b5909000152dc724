"""Run a streaming query once over the available data, or at a fixed interval until stopped."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from sessionmill.sources.tables import KeyedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Schedule:
    """Trigger settings for a streaming query.

    Attributes:
        interval: the trigger interval, also used as the retry delay after a failure.
        once: process the available data and return. Failures are raised instead of retried.
        stop: set this from another thread to stop the query.
    """

    interval: timedelta = timedelta(minutes=10)
    once: bool = False
    stop: Event = field(default_factory=Event)


def run_foreach_batch(
    table: KeyedTable,
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    schedule: Schedule | None = None,
    name: str = "stream",
) -> None:
    """Pass each micro-batch and its batch id to `on_batch`, which writes to `table`.

    The checkpoint is stored in the table's folder to keep the two in sync. On restart, an
    unfinished batch is replayed with the same rows and id. Starting a query that is already active
    in this session fails, and a query that is stopped externally raises a RuntimeError.
    """
    schedule = schedule or Schedule()
    writer = (
        stream.writeStream.outputMode("update")
        .queryName(f"{name} into {table.database}.{table.name}")
        .option("checkpointLocation", f"{table.folder}/checkpoints/{name}")
        .foreachBatch(on_batch)
    )
    if schedule.once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return

    interval_seconds = schedule.interval.total_seconds()
    while not schedule.stop.is_set():
        query = writer.trigger(
            processingTime=f"{round(interval_seconds * 1000)} milliseconds"
        ).start()
        try:
            while not schedule.stop.is_set():
                if query.awaitTermination(1) and not schedule.stop.is_set():
                    raise RuntimeError(
                        f"the stream '{query.name}' was stopped from outside"
                    )
        except StreamingQueryException:
            logger.exception(
                "a pass into %s failed; next try in %s", table.name, schedule.interval
            )
            schedule.stop.wait(interval_seconds)
        finally:
            query.stop()
