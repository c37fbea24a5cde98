"""Builders for small test inputs. All people, servers and clinical values are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from caretables.plans import raw_job
from caretables.resources import PATIENT, Resource
from caretables.schemas import PAGE_SCHEMA, RAW_SCHEMA
from caretables.sources.lake import Lake
from caretables.sources.local import create_local_df

SERVER = "https://clinic.example/r4"


def day(day_number: int) -> date:
    """Return the date of the n-th load day, counting from 1."""
    return date(2024, 3, 1) + timedelta(days=day_number - 1)


def load_timestamp(day_number: int, hours: float = 6) -> datetime:
    """Return a naive UTC timestamp on the n-th load day, defaulting to the daily run time."""
    return datetime(2024, 3, 1) + timedelta(days=day_number - 1, hours=hours)


def raw_row(
    payload: str,
    loaded: int | str = 1,
    extracted: datetime | str | None = "",
    url: str = SERVER,
) -> tuple:
    """Build a raw record. The extraction timestamp defaults to the run time of its load day."""
    extracted = load_timestamp(loaded) if extracted == "" else extracted
    load_date = day(loaded).isoformat() if isinstance(loaded, int) else loaded
    return (
        payload,
        "b",
        1,
        extracted.isoformat() if isinstance(extracted, datetime) else extracted,
        url,
        load_date,
        None,
    )


def record(
    fhir_id: str, loaded: int = 1, extracted: datetime | str | None = "", **fields
) -> tuple:
    """Build a raw record for a FHIR resource with the given id and additional fields."""
    return raw_row(
        json.dumps({"id": fhir_id, **fields}, ensure_ascii=False), loaded, extracted
    )


def make_raw_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, RAW_SCHEMA)


def land_raw_records(
    lake: Lake, rows: Iterable[tuple], resource: Resource = PATIENT
) -> None:
    """Write raw records to their load date partitions."""
    raw_job.write_raw_records(lake, resource, make_raw_df(lake.spark, rows))


def make_bundle(resources: Sequence[dict], next_url: str | None = None) -> str:
    """Build the JSON body of a FHIR search response."""
    links = [{"relation": "self", "url": SERVER}] + (
        [{"relation": "next", "url": next_url}] if next_url else []
    )
    return json.dumps(
        {
            "id": "b",
            "link": links,
            "entry": [{"resource": resource} for resource in resources],
        }
    )


def page(
    fetch_id: int,
    resource_type: str,
    body: str | None,
    loaded: int = 1,
    hours: int = 6,
    url: str = "",
) -> tuple:
    """Build a landed response page. The default request URL is unique per ``fetch_id``."""
    extracted = load_timestamp(loaded, hours).isoformat()
    return (
        fetch_id,
        resource_type,
        day(loaded).isoformat(),
        extracted,
        1,
        url or f"{SERVER}?page={fetch_id}",
        body,
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, PAGE_SCHEMA)


def make_coding(
    code: str | None, display: str | None = None, system: str = "urn:example:codes"
) -> dict:
    return {"coding": [{"system": system, "code": code, "display": display}]}


def subject(patient_id: str) -> dict:
    return {"reference": f"Patient/{patient_id}"}
