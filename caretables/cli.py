"""Run and inspect a lake of clinical tables. The exit status is 1 if a job or a check failed."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from caretables.analytics import reports
from caretables.functions.times import get_start_of_day
from caretables.plans import (
    bronze_job,
    daily,
    deletion_job,
    erasure_job,
    gold_job,
    raw_job,
    repair_job,
    silver_job,
)
from caretables.plans.runlog import LayerFailedError
from caretables.quality import checks, runs
from caretables.resources import RESOURCES
from caretables.schemas import LOG_SCHEMA, PAGE_SCHEMA, RAW_SCHEMA
from caretables.session import build_session
from caretables.sources import extraction
from caretables.sources.files import MissingTableError
from caretables.sources.lake import Lake
from caretables.sources.local import create_local_df
from caretables.streaming import feeds, layers, monitors
from caretables.streaming.runner import run_available_now, read_file_stream

LAYERS = {
    "bronze": bronze_job.run,
    "silver": silver_job.run,
    "silver-catch-up": lambda lake, _: silver_job.catch_up(lake),
    "silver-rebuild": lambda lake, _: silver_job.rebuild(
        lake, silver_job.read_merged_raw(lake)
    ),
    "deletions": deletion_job.run,
    "gold": gold_job.run,
}

REPORTS = {
    "top-conditions": reports.top_conditions,
    "gender-distribution": reports.gender_distribution,
    "encounter-duration": reports.encounter_duration,
}

# Each streaming job with the schemas of the folders that it reads.
STREAMS = {
    "pages": (layers.ingest_pages, [PAGE_SCHEMA]),
    **{
        f"bronze-{one.folder}": (
            partial(layers.upsert_bronze, resource=one),
            [RAW_SCHEMA],
        )
        for one in RESOURCES
    },
    **{
        f"silver-{one.folder}": (
            partial(layers.maintain_history, resource=one),
            [RAW_SCHEMA],
        )
        for one in RESOURCES
    },
    **{
        f"contents-{one.folder}": (
            partial(feeds.feed_contents, resource=one),
            [RAW_SCHEMA],
        )
        for one in RESOURCES
    },
    "condition-prevalence": (layers.maintain_prevalence, [RAW_SCHEMA]),
    "observation-encounter-pairs": (feeds.feed_pairs, [RAW_SCHEMA, RAW_SCHEMA]),
    "observation-windows": (monitors.monitor_observations, [RAW_SCHEMA]),
    "error-incidents": (monitors.monitor_errors, [LOG_SCHEMA]),
}

MAX_DISPLAY_ROWS = 100

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return int(bool(options.command(Lake(build_session(), options.lake), options)))
    except (LayerFailedError, MissingTableError) as error:
        logger.error("%s", error)
        return 1


def extract(lake: Lake, options: Namespace) -> None:
    """Page through the servers' searches for recently updated resources, and land the responses."""
    servers = create_local_df(
        lake.spark, [[url] for url in options.servers], "base_url string"
    )
    searches = extraction.build_searches(
        servers, datetime.now(timezone.utc), options.params
    )
    requests = extraction.build_initial_requests(
        searches, options.start_date, options.end_date, options.page_size
    )
    paging = extraction.Paging(options.max_pages, options.keep_address)
    raw_job.extract(
        lake, requests, extraction.http_transport(options.connections), paging
    ).require_success()


def run(lake: Lake, options: Namespace) -> bool:
    """Take one day's landed pages through raw, bronze, silver and gold."""
    pages = (
        lake.spark.read.schema(PAGE_SCHEMA).parquet(options.pages)
        if options.pages
        else None
    )
    return daily.run_day(
        lake, options.day, pages, options.start_date, options.end_date
    ).failed


def import_exports(lake: Lake, options: Namespace) -> None:
    """Add export files, JSON lines in one folder per resource, to the raw folders."""
    raw_job.import_exports(
        lake, options.folder, options.day, options.source_url
    ).require_success()


def import_notices(lake: Lake, options: Namespace) -> None:
    """Add the servers' deletion notices, a Parquet table. From then on, daily runs close deleted resources."""
    logger.info(
        "%d notices stored",
        deletion_job.store_notices(lake, lake.spark.read.parquet(options.folder)),
    )


def erase(lake: Lake, options: Namespace) -> None:
    """Remove the patients whose notices demand erasure from all layers. Afterwards, delete what `unused` lists."""
    erasure_job.run(
        lake, erasure_job.get_patients_to_erase(lake.notices().read()), options.day
    )


def repair(lake: Lake, options: Namespace) -> None:
    """Mend the version chains of the silver tables, and quarantine the rows that this drops or alters."""
    for resource in RESOURCES:
        repair_job.run(lake, resource)


def load(lake: Lake, options: Namespace) -> None:
    """Run single layers, in the given order."""
    for layer in options.layers:
        LAYERS[layer](lake, options.day).require_success()


def stream(lake: Lake, options: Namespace) -> None:
    """Run a streaming job over the files that have landed since it last ran, or keep it running."""
    job, schemas = STREAMS[options.job]
    if len(options.folders) != len(schemas):
        raise SystemExit(f"{options.job} reads {len(schemas)} folder(s)")
    sources = zip(options.folders, schemas)
    writer = job(
        *[
            read_file_stream(lake.spark, folder, schema, options.format)
            for folder, schema in sources
        ],
        lake,
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def quarantine(lake: Lake, options: Namespace) -> None:
    """Set aside the raw records of one day, and the undated ones, that the bronze load refuses."""
    days = [options.day, None]
    raw = {resource: lake.raw(resource).read(days) for resource in RESOURCES}
    logger.info("%d records quarantined", bronze_job.quarantine(lake, raw, days))


def check(lake: Lake, options: Namespace) -> bool:
    """Run the quality checks of all layers."""
    errors_since = (
        get_start_of_day(options.errors_since) if options.errors_since else None
    )
    return bool(checks.check_lake(lake, errors_since).failed)


def report(lake: Lake, options: Namespace) -> None:
    """Show a standard report."""
    gold_job.register_views(lake)
    REPORTS[options.name](lake.spark).show(MAX_DISPLAY_ROWS, truncate=False)


def sql(lake: Lake, options: Namespace) -> None:
    """Show the first rows of a SQL query over the gold tables, or write all of them to a folder."""
    gold_job.register_views(lake)
    rows = lake.spark.sql(options.query)
    if options.output:
        rows.write.save(options.output, options.format, header=True)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def log(lake: Lake, options: Namespace) -> None:
    """Show the latest events of the run log."""
    runs.recent_events(lake.log().read(), options.events).show(
        options.events, truncate=100
    )


def unused(lake: Lake, _: Namespace) -> None:
    """List the folders that no table needs any more."""
    for table in lake.stored_tables():
        for folder in table.unused_folders():
            print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog=__package__, description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    a_day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    dated = ArgumentParser(add_help=False)
    dated.add_argument(
        "--day",
        default=datetime.now(timezone.utc).date(),
        help="run day (default: today)",
        **a_day,
    )
    ranged = ArgumentParser(add_help=False)
    ranged.add_argument(
        "--start-date",
        help="take only resources last updated on or after this day",
        **a_day,
    )
    ranged.add_argument(
        "--end-date",
        help="take only resources last updated on or before this day",
        **a_day,
    )

    def add(
        command: Callable[[Lake, Namespace], bool | None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        arguments = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        arguments.add_argument("lake", help="storage folder of the lake")
        arguments.set_defaults(command=command)
        return arguments

    arguments = add(extract, ranged)
    arguments.add_argument(
        "servers", nargs="+", metavar="server", help="base URL of a FHIR server"
    )
    arguments.add_argument(
        "--page-size", type=int, default=extraction.PAGE_SIZE, help="entries per page"
    )
    arguments.add_argument(
        "--max-pages", type=int, help="pages per search (default: all)"
    )
    arguments.add_argument(
        "--keep-address",
        action="store_true",
        help="take only the parameters from next links",
    )
    arguments.add_argument(
        "--params",
        help="further search parameters, URL-encoded, such as '_tag=ward&_count=50'",
    )
    arguments.add_argument(
        "--connections",
        type=int,
        default=extraction.MAX_CONNECTIONS,
        help="requests at a time",
    )
    add(run, dated, ranged).add_argument(
        "--pages", help="Parquet table of pages to use instead of the landed ones"
    )
    arguments = add(import_exports, dated)
    arguments.add_argument(
        "folder",
        help="folder with the subfolders patient, encounter, observation and condition",
    )
    arguments.add_argument(
        "--source-url",
        required=True,
        help="what to record as the origin of bare resources",
    )
    add(import_notices).add_argument("folder", help="where the notices are")
    add(erase, dated)
    add(repair)
    add(load, dated).add_argument("layers", nargs="+", choices=LAYERS)
    arguments = add(stream)
    arguments.add_argument(
        "job", choices=STREAMS, metavar="job", help="one of: %(choices)s"
    )
    arguments.add_argument(
        "folders", nargs="+", metavar="folder", help="where the job's files land"
    )
    arguments.add_argument(
        "--format",
        choices=("json", "parquet"),
        default="json",
        help="format of those files",
    )
    arguments.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '10 minutes', say",
    )
    add(quarantine, dated)
    add(check).add_argument(
        "--errors-since", help="ignore errors logged before this day", **a_day
    )
    add(report).add_argument("name", choices=REPORTS)
    arguments = add(sql)
    arguments.add_argument("query")
    arguments.add_argument(
        "--output", metavar="FOLDER", help="new folder for the whole result"
    )
    arguments.add_argument(
        "--format",
        choices=("parquet", "json", "csv"),
        default="parquet",
        help="its format",
    )
    add(log).add_argument("--events", type=int, default=20, help="how many to show")
    add(unused)
    return parser
