"""Ingestion of raw records from API servers, response pages and export files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretables.functions.times import RUN_HOUR
from caretables.layers import bronze
from caretables.operators.stack import union_by_name
from caretables.plans import bronze_job, raw_job
from caretables.plans.runlog import run_concurrently
from caretables.quality import feeds
from caretables.queries.dataset import RUN_DAY, Dataset
from caretables.resources import RESOURCES, VERSION_ID_PATH, Resource
from caretables.sources import extraction
from caretables.sources.lake import Lake
from caretables.sources.scratch import create_scratch_folder

EXPORT_SOURCE = "https://records.example/r4"


def api_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the paginated searches from the landed pages and return one row per request attempt.

    On the last row of each search, ``ending`` records whether pagination completed or why it stopped early.
    """
    recorded_pages = Dataset(spark, sf_dir).pages()
    return _extract(
        recorded_pages.filter("page_number = 1"),
        extraction.replay_transport(recorded_pages),
        extraction.Paging(),
    )


def search_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the configured searches, each with its own parameters, against recorded server responses.

    The output has the same format as ``api_extraction``, and failed attempts report their HTTP status. The
    servers are behind proxies, so every page is requested from the search's original address.
    """
    dataset = Dataset(spark, sf_dir)
    started_at = F.concat("load_date", F.lit(f"T{RUN_HOUR:02d}:00:00"))
    searches = dataset.table("api_searches").withColumn(
        "extraction_timestamp", started_at
    )
    column_mapping = {"request_url": "api_url_or_params", "response_id": "fetch_id"}
    transport = extraction.replay_transport(
        dataset.table("api_responses").withColumnsRenamed(column_mapping),
        ["api_url_or_params"],
    )
    return _extract(
        extraction.build_initial_requests(searches),
        transport,
        extraction.Paging(keep_address=True),
    )


def raw_ingestion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the entries of the landed pages as raw records and return them with their source page."""
    return raw_job.run_and_list(Lake.temporary(spark), Dataset(spark, sf_dir).pages())


def bare_resource_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import export file lines as raw records, load them into bronze and return the valid records."""
    lines = Dataset(spark, sf_dir).table("bare_lines")
    lake = Lake.temporary(spark)
    export_dir = create_scratch_folder(spark, "exports")

    def write_export_files(resource: Resource) -> None:
        resource_lines = lines.filter(F.col("resource_folder") == resource.folder)
        resource_lines.select("line_text").write.text(f"{export_dir}/{resource.folder}")

    run_concurrently(lake, write_export_files, RESOURCES)
    raw_job.import_exports(lake, export_dir, RUN_DAY, EXPORT_SOURCE).require_success()
    bronze_job.run(lake).require_success()
    raw_records = union_by_name(lake.raw(resource).read() for resource in RESOURCES)
    return bronze.get_valid_records(
        raw_records, {"version_id": VERSION_ID_PATH}
    ).select(
        "resource_type",
        "fhir_id",
        "version_id",
        "raw_json",
        "extraction_timestamp",
        "api_url_or_params",
        "load_date",
    )


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the raw records rejected by the bronze load, with their rejection reason and source."""
    lake = Lake.temporary(spark)
    bronze_job.quarantine(lake, Dataset(spark, sf_dir).raw_tables())
    return lake.quarantine().read().drop("load_day")


def extraction_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records selected by a size-limited search with a three-day lookback, and the candidate count."""
    window_start = RUN_DAY - timedelta(days=extraction.LOOKBACK_DAYS - 1)
    return feeds.extraction_window(
        Dataset(spark, sf_dir).labelled_raw(), window_start, RUN_DAY
    )


def bundle_paging_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the pagination completeness of each extraction using its pages' ``next`` links."""
    return feeds.paging_audit(Dataset(spark, sf_dir).pages())


def newest_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate overlapping extractions, keeping the latest record for each ID."""
    return feeds.newest_records(Dataset(spark, sf_dir).labelled_raw())


def _extract(
    requests: DataFrame,
    transport: extraction.Transport,
    paging_config: extraction.Paging,
) -> DataFrame:
    lake = Lake.temporary(requests.sparkSession)
    raw_job.extract(lake, requests, transport, paging_config)
    return lake.pages().read().drop("load_day")
