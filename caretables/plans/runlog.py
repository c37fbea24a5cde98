"""Run log events and the shared layer runner, which handles per-table failure isolation, timing and logging."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from caretables.schemas import LOG_SCHEMA
from caretables.sources.lake import Lake
from caretables.sources.local import create_local_df

SUCCESS = "SUCCESS"
WARNING = "WARNING"
ERROR = "ERROR"
SKIPPED = "SKIPPED"
BLOCKED = "BLOCKED"

_LOG_LEVELS = {WARNING: logging.WARNING, ERROR: logging.ERROR, BLOCKED: logging.ERROR}

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Event:
    """Run log entry for a single load. ``resource`` is a resource type or the name of a gold table."""

    resource: str
    layer: str
    records_count: int | None
    status: str = SUCCESS
    message: str = ""
    log_ts: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def as_row(self) -> list:
        """Return the field values in ``LOG_SCHEMA`` column order."""
        return [getattr(self, name) for name in LOG_SCHEMA.names]

    def __str__(self) -> str:
        return f"{self.layer} {self.resource} {self.status} records={self.records_count} {self.message}".rstrip()


@dataclass(frozen=True)
class LayerResult:
    """Result of a layer's job: one event per table and the elapsed time."""

    layer: str
    events: list[Event]
    seconds: float

    @property
    def failures(self) -> list[Event]:
        """The events of tables that could not be loaded."""
        return [event for event in self.events if event.status in (ERROR, BLOCKED)]

    def require_success(self) -> "LayerResult":
        """Raise ``LayerFailedError`` if any table could not be loaded."""
        if self.failures:
            raise LayerFailedError(self)
        return self


class LayerFailedError(RuntimeError):
    """Raised when a layer fails to load one or more of its tables."""

    def __init__(self, result: LayerResult):
        causes = "; ".join(
            f"{event.resource}: {event.message}" for event in result.failures
        )
        super().__init__(f"the {result.layer} layer failed: {causes}")
        self.result = result


def run_layer(
    lake: Lake, layer: str, loaders: Mapping[str, Callable[[], Event]]
) -> LayerResult:
    """Run the named loaders concurrently and log their events. A failure in one does not stop the others."""

    def run_loader(name: str) -> Event:
        try:
            return loaders[name]()
        except Exception as error:
            logger.exception("%s load of %s failed", layer, name)
            return Event(name, layer, 0, ERROR, str(error))

    start_time = time.monotonic()
    events = run_concurrently(lake, run_loader, loaders)
    log_events(lake, events)
    return LayerResult(layer, events, time.monotonic() - start_time)


def run_concurrently(
    lake: Lake, func: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Apply ``func`` to each item in a thread pool, so that Spark jobs on small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(lake.concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(lake.spark)(func), item)
            for item in items
        ]
        return [future.result() for future in futures]


def log_events(lake: Lake, events: list[Event]) -> None:
    """Append events to the lake's run log in a single write."""
    for event in events:
        logger.log(_LOG_LEVELS.get(event.status, logging.INFO), "%s", event)
    lake.log().record(event.as_row() for event in events)


def events_to_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    """Convert events to a DataFrame with the run log schema."""
    return create_local_df(spark, [event.as_row() for event in events], LOG_SCHEMA)
