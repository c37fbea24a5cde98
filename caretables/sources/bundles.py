"""Parse landed FHIR search responses (bundles) into raw records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.functions.documents import (
    evaluate_once,
    extract_json_text,
    restore_long_numbers,
    unescaped_json,
    with_json_object,
)
from caretables.functions.times import parse_time, to_utc_date
from caretables.operators.lookup import join_dimension
from caretables.operators.newest import keep_latest
from caretables.resources import LAST_UPDATED_PATH, RESOURCES
from caretables.schemas import BUNDLE_SCHEMA, RAW_SCHEMA

# Composite keys identifying an extraction across all servers, and a request within that extraction.
EXTRACTION_KEYS = ("resource_type", "load_date", "extraction_timestamp")
REQUEST_KEYS = (*EXTRACTION_KEYS, "api_url_or_params")

ENTRY_COLUMNS = ("fetch_id", "entry_number", "fhir_id", *RAW_SCHEMA.names)


def filter_supported_pages(pages: DataFrame) -> DataFrame:
    """Filter pages to the supported resource types."""
    return pages.filter(
        F.col("resource_type").isin([resource.name for resource in RESOURCES])
    )


def get_latest_extractions(pages: DataFrame) -> DataFrame:
    """Return the latest extraction per resource type and load date, so a rerun supersedes earlier runs."""
    return pages.groupBy("resource_type", "load_date").agg(
        F.max("extraction_timestamp").alias("extraction_timestamp")
    )


def get_effective_pages(pages: DataFrame) -> DataFrame:
    """Return the latest page per request, restricted to the latest extraction per resource type and load date.

    Deduplicating first shuffles the response bodies only once: by the time of the join, Spark has runtime
    statistics for the small extractions side and broadcasts it.
    """
    return join_dimension(
        keep_latest(pages, REQUEST_KEYS, ["fetch_id"]),
        get_latest_extractions(pages),
        EXTRACTION_KEYS,
        "inner",
    )


def explode_entries(pages: DataFrame) -> DataFrame:
    """Explode bundles into one raw record per entry, with source metadata.

    Bodies that are not valid JSON objects are skipped. An entry with no ``resource`` field is itself the resource.
    """
    entries_df = _with_parsed_bundle(pages).selectExpr(
        "* EXCEPT (bundle)",
        "coalesce(bundle.id, '') AS bundle_id",
        "posexplode(bundle.entry) AS (position, entry)",
    )
    resources_df = entries_df.withColumn(
        "resource",
        F.coalesce(extract_json_text("entry", "resource"), "entry", F.lit("null")),
    )
    derived_columns = {
        "entry_number": F.expr("position + 1"),
        "fhir_id": extract_json_text("resource", "id"),
        "raw_json": unescaped_json("resource"),
    }
    restored_columns = {
        name: restore_long_numbers(name)
        for name in ("fhir_id", "raw_json", "bundle_id")
    }
    return (
        resources_df.withColumns(derived_columns)
        .withColumns(restored_columns)
        .selectExpr(*ENTRY_COLUMNS)
    )


def with_paging(pages: DataFrame) -> DataFrame:
    """Add pagination columns: a ``readable`` flag, the ``entries`` count and the first next link as ``next_url``."""
    next_links = F.filter(
        "bundle.link", lambda link: extract_json_text(link, "relation") == "next"
    )
    return _with_parsed_bundle(pages).select(
        *pages.columns,
        F.col("bundle").isNotNull().alias("readable"),
        F.coalesce(F.array_size("bundle.entry"), F.lit(0)).alias("entries"),
        extract_json_text(F.get(next_links, 0), "url").alias("next_url"),
    )


def updated_between(
    records: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter raw records by last-updated UTC date, bounds inclusive. Return all records if neither bound is set."""
    if start_date is None and end_date is None:
        return records
    timestamped_df = records.withColumn(
        "_updated", evaluate_once(extract_json_text("raw_json", LAST_UPDATED_PATH))
    )
    updated_date = to_utc_date(parse_time("_updated"))
    return timestamped_df.filter(
        updated_date.between(start_date or updated_date, end_date or updated_date)
    ).drop("_updated")


def _with_parsed_bundle(pages: DataFrame) -> DataFrame:
    return with_json_object(pages, "bundle_json", BUNDLE_SCHEMA, "bundle")
