"""Scheduled daily pipeline: run the raw, bronze, silver and gold layers in order."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.functions.times import parse_day
from caretables.plans import bronze_job, deletion_job, gold_job, raw_job, silver_job
from caretables.plans.runlog import LayerFailedError, LayerResult
from caretables.sources.lake import Lake

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """Results of the layers a run started, in execution order. Only the last one can have failed."""

    run_day: date
    layers: list[LayerResult]

    @property
    def failed(self) -> bool:
        """Whether the run stopped before all tables were published."""
        return bool(self.layers[-1].failures)

    def require_success(self) -> "RunResult":
        """Raise ``LayerFailedError`` if the run stopped early and left the gold tables stale."""
        self.layers[-1].require_success()
        return self

    def __str__(self) -> str:
        summaries = [
            f"{r.layer} {'FAILED' if r.failures else 'SUCCESS'} in {r.seconds:.1f}s"
            for r in self.layers
        ]
        return f"run of {self.run_day}: {', '.join(summaries)}"


def run_day(
    lake: Lake,
    day: date,
    pages: DataFrame | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    as_of: date | None = None,
) -> RunResult:
    """Process the pages landed on ``day`` through all layers, stopping after the first layer that fails.

    Each layer reads only the persisted output of the previous one, so any day can safely be rerun, and
    the next day's run picks up unprocessed data. ``pages`` defaults to the pages landed in the lake, and
    ``as_of``, the reference date for ages, defaults to the run day. If the lake stores deletion notices,
    deleted resources are closed before gold is published.
    """
    pages_df = (
        lake.pages().read([day])
        if pages is None
        else pages.filter(F.col("load_date") == day.isoformat())
    )
    deletion_steps = (
        [lambda: deletion_job.run(lake, day)] if lake.notices().exists else []
    )
    steps = (
        lambda: raw_job.run(lake, pages_df, start_date, end_date),
        lambda: bronze_job.run(lake, day),
        lambda: silver_job.run(lake, day),
        *deletion_steps,
        lambda: gold_job.run(lake, as_of or day),
    )
    result = RunResult(day, [])
    try:
        for step in steps:
            result.layers.append(step().require_success())
    except LayerFailedError as error:
        result.layers.append(error.result)
    logger.log(logging.ERROR if result.failed else logging.INFO, "%s", result)
    return result


def get_load_days(rows: DataFrame) -> list[date]:
    """Return the valid load dates of landed pages or raw records in ascending order."""
    days_df = (
        rows.select("load_date").distinct().select(parse_day("load_date")).dropna()
    )
    return sorted(day for (day,) in days_df.collect())
