"""Tests for raw ingestion from APIs, bundle pages and export files. Malformed and edge-case payloads are synthetic."""

import io
import json
from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.error import HTTPError

from caretables.layers import bronze
from caretables.plans import bronze_job, raw_job
from caretables.queries.ingestion import api_extraction, search_extraction
from caretables.resources import ENCOUNTER, PATIENT
from caretables.schemas import RAW_SCHEMA
from caretables.sources import bundles, extraction
from caretables.sources.local import create_local_df
from tests.builders import SERVER, make_bundle, day, load_timestamp, page, make_pages_df
from tests.comparing import (
    assert_tables_equal,
    sort_rows,
    to_dicts,
    run_sql,
    to_sorted_tuples,
)


def read_raw_ids(lake, resource=PATIENT) -> list[tuple]:
    return to_sorted_tuples(
        lake.raw(resource)
        .read()
        .selectExpr("load_day", "get_json_object(raw_json, '$.id')")
    )


def test_explode_entries_preserves_values_of_wrapped_and_bare_resources(spark):
    resource = {
        "z": 1.5,
        "id": "7",
        "name": [{"given": ["Zoë 😀", 'a "b"\n']}],
        "gone": None,
    }
    body = json.dumps(
        {"link": "odd", "entry": [{"resource": resource}, resource, {"search": {}}]},
        indent=2,
    )
    invalid_bodies = [
        None,
        body[:-1],
        "<html>busy</html>",
        "{}",
        '{"entry": {}}',
        f"[{body}]",
    ]
    pages_df = make_pages_df(
        spark,
        [page(i, "Patient", text) for i, text in enumerate([body, *invalid_bodies])],
    )

    compact_json = json.dumps(resource, ensure_ascii=False, separators=(",", ":"))
    entries = to_sorted_tuples(
        bundles.explode_entries(pages_df),
        "entry_number",
        "fhir_id",
        "bundle_id",
        "raw_json",
    )
    assert entries == [
        (1, "7", "", compact_json),
        (2, "7", "", compact_json),
        (3, None, "", '{"search":{}}'),
    ]


def test_explode_entries_preserves_numbers_beyond_double_precision(spark):
    resource = '{"id":12345678901234567890.5,"v":[0.12345678901234567890123,9007199254740993.0,1e400,1.5,"1e400"]}'
    body = f'{{"id": 1e-400, "entry": [{{"resource": {resource}}}, {resource}]}}'
    entries_df = bundles.explode_entries(
        make_pages_df(spark, [page(1, "Patient", body)])
    )
    assert (
        to_sorted_tuples(entries_df, "bundle_id", "fhir_id", "raw_json")
        == [("1e-400", "12345678901234567890.5", resource)] * 2
    )


def test_ingestion_uses_latest_extraction_and_rerun_overwrites_only_its_partition(
    spark, lake
):
    pages = [
        page(1, "Patient", make_bundle([{"id": "superseded"}]), hours=5),
        page(2, "Patient", make_bundle([{"id": "retried"}]), url=SERVER),
        page(3, "Patient", make_bundle([{"id": "a"}, {"id": "a"}]), url=SERVER),
        page(4, "Patient", make_bundle([{"id": "b"}]), loaded=2),
        page(5, "Patient", None, loaded=2),
        page(6, "Encounter", make_bundle([])),
        page(7, "encounter", make_bundle([{"id": "misfiled"}])),
    ]
    raw_job.run(lake, make_pages_df(spark, pages), resources=[PATIENT, ENCOUNTER])
    assert read_raw_ids(lake) == [(day(1), "a"), (day(1), "a"), (day(2), "b")]
    assert not lake.raw(ENCOUNTER).exists
    assert to_sorted_tuples(
        lake.log().read(), "resource", "status", "records_count", "message"
    ) == [
        ("Encounter", "WARNING", 0, "no entries"),
        ("Patient", "SUCCESS", 3, "pages=3"),
    ]
    first_line = spark.read.text(lake.raw(PATIENT).read().inputFiles()).first()[0]
    assert list(json.loads(first_line)) == RAW_SCHEMA.names

    raw_job.run(
        lake,
        make_pages_df(spark, [page(8, "Patient", make_bundle([{"id": "c"}]), hours=9)]),
        resources=[PATIENT],
    )
    assert read_raw_ids(lake) == [(day(1), "c"), (day(2), "b")]


def test_date_range_is_inclusive_and_uses_utc(spark, lake):
    last_updated_by_id = {
        "before": "2024-03-02T01:00:00+02:00",
        "first": "2024-03-02",
        "last": "2024-03-03T23:59:59.999Z",
        "after": "2024-03-03T23:00:00-02:00",
        "unreadable": "soon",
        "undated": None,
    }
    body = make_bundle(
        [
            {"id": fhir_id, "meta": {"lastUpdated": ts}}
            for fhir_id, ts in last_updated_by_id.items()
        ]
    )
    raw_job.run(
        lake,
        make_pages_df(spark, [page(1, "Patient", body)]),
        day(2),
        day(3),
        [PATIENT],
    )
    assert read_raw_ids(lake) == [(day(1), "first"), (day(1), "last")]


def test_import_exports_accepts_mixed_bare_resources_and_raw_records(
    spark, lake, tmp_path
):
    raw_record = {
        "raw_json": '{"id": "wrapped"}',
        "load_date": "2024-03-01",
        "api_url_or_params": "own",
    }
    lines = [
        '{"id": "bare", "weight": 1.50}',
        json.dumps(raw_record),
        '{"id": "torn"',
        "",
    ]
    Path(tmp_path, "exports/patient/deep").mkdir(parents=True)
    Path(tmp_path, "exports/patient/deep/a.ndjson").write_text("\n".join(lines))

    result = raw_job.import_exports(lake, f"{tmp_path}/exports", day(5), SERVER)
    assert [event.status for event in result.events] == [
        "SUCCESS",
        "SKIPPED",
        "SKIPPED",
        "SKIPPED",
    ]
    same_day_pages_df = make_pages_df(
        spark, [page(1, "Patient", make_bundle([{"id": "paged"}]), 5, url="searched")]
    )
    raw_job.run(lake, same_day_pages_df, resources=[PATIENT])
    bronze_job.run(lake).require_success()
    bronze_df = lake.bronze(PATIENT).read()
    assert to_sorted_tuples(
        bronze_df, "raw_json", "load_date", "extraction_timestamp", "api_url_or_params"
    ) == [
        (lines[0], day(5), load_timestamp(5), SERVER),
        (raw_record["raw_json"], day(1), None, "own"),
        ('{"id":"paged"}', day(5), load_timestamp(5), "searched"),
    ]


def test_external_bronze_table_is_imported_through_raw_layer(spark, lake, data_dir):
    external_df = spark.read.parquet(
        str(data_dir / "sf0.001" / "prior_bronze_encounter.parquet")
    )
    latest_df = bronze.get_latest_records(external_df)
    raw_job.import_bronze(lake, ENCOUNTER, latest_df)
    bronze_job.run(lake, resources=[ENCOUNTER]).require_success()
    assert_tables_equal(lake.bronze(ENCOUNTER).read(), latest_df)

    lake.bronze(ENCOUNTER).append(external_df)
    [failure] = bronze_job.run(lake, resources=[ENCOUNTER]).failures
    assert "its journal does not know" in failure.message


def test_search_defaults_to_last_three_days_sorted_descending(spark):
    def build_query_string(extra_params: str | None = None, **options) -> str:
        servers_df = create_local_df(spark, [[f"{SERVER}/"]], "base_url string")
        searches_df = extraction.build_searches(
            servers_df, datetime(2024, 3, 3, 6, tzinfo=timezone.utc), extra_params
        )
        *other_requests, patient_request = to_sorted_tuples(
            extraction.build_initial_requests(searches_df, **options)
        )
        assert len(other_requests) == 3 and patient_request[:3] == (
            "Patient",
            "2024-03-03",
            "2024-03-03T06:00:00.000000",
        )
        return patient_request[3].removeprefix(f"{SERVER}/Patient?")

    assert (
        build_query_string()
        == build_query_string("")
        == "_count=20&_lastUpdated=ge2024-03-01&_sort=-_lastUpdated"
    )
    assert (
        build_query_string("_tag=a%7Cb&_count=5")
        == "_count=5&_lastUpdated=ge2024-03-01&_sort=-_lastUpdated&_tag=a%7Cb"
    )
    assert "=ge2024-03-02&_lastUpdated=le2024-03-09&" in build_query_string(
        start_date=day(2), end_date=day(9)
    )


def make_stub_transport(responses: dict[str, list]) -> extraction.Transport:
    """Build an HTTP transport with stubbed responses: a body, an HTTP error status, or None for a timeout."""

    def open_url(request, timeout):
        response = responses[request.full_url].pop(0)
        if response is None:
            raise TimeoutError(f"no answer within {timeout} seconds")
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "refused", None, None)
        return io.BytesIO(response.encode())

    return extraction.http_transport(2, backoff=0, open_url=open_url)


def test_extraction_retries_paginates_and_reports_stop_reasons(spark, lake):
    entries = [{"id": "7"}]
    link_variants = [
        f"{SERVER}/long",
        "/r4/long",
        "long",
        "",
        "http://backend.example:8080/store",
    ]
    responses = {
        f"long?page={n}": [make_bundle(entries, f"{link_variants[n % 5]}?page={n + 1}")]
        for n in range(1, 12)
    } | {
        "long?page=12": [make_bundle(entries)],
        "flaky": [429, "<html>busy</html>", make_bundle(entries, "ring")],
        "ring": [make_bundle(entries, f"{SERVER}/flaky")],
        "empty": [make_bundle([], f"{SERVER}/unasked")],
        "leaving": [make_bundle(entries, "https://elsewhere.example/r4")],
        "down": [None, None, None, make_bundle(entries)],
        "locked": [401, 401, 401],
    }
    start_paths = {
        "Patient": ["long?page=1"],
        "Condition": ["flaky", "empty", "leaving"],
        "Encounter": ["down", "locked"],
    }
    requests = [
        page(0, resource, None, url=f"{SERVER}/{path}")
        for resource, paths in start_paths.items()
        for path in paths
    ]
    transport = make_stub_transport(
        {f"{SERVER}/{path}": bodies for path, bodies in responses.items()}
    )
    result = raw_job.extract(lake, make_pages_df(spark, requests), transport)

    assert [
        (event.records_count, event.status, event.message) for event in result.events
    ] == [
        (
            4,
            "WARNING",
            "link followed before: 1, link on an empty page: 1, link to another server: 1",
        ),
        (
            0,
            "ERROR",
            "unreadable page (HTTP 401): 1, unreadable page (TimeoutError): 1",
        ),
        (12, "SUCCESS", "last page: 1"),
    ]
    pages_df = lake.pages().read([day(1)])
    flaky_df = pages_df.filter("api_url_or_params LIKE '%flaky'")
    assert to_sorted_tuples(flaky_df, "attempt", "failure") == [
        (1, "HTTP 429"),
        (2, "unreadable body"),
        (3, None),
    ]
    assert bundles.explode_entries(bundles.get_effective_pages(pages_df)).count() == 15

    [limit_event] = raw_job.extract(
        lake,
        make_pages_df(spark, requests[:1]),
        transport,
        extraction.Paging(max_pages=2),
    ).events
    assert (limit_event.records_count, limit_event.status, limit_event.message) == (
        2,
        "WARNING",
        "page limit: 1",
    )


def fetch_pages(
    responses: dict[str, list[str | None]], url: str, keep_address: bool = False
) -> list[tuple]:
    """Paginate sequentially through recorded responses and return (URL, page, attempt, body) for each request."""
    attempts, visited_urls = [], []
    while url and url not in visited_urls:
        visited_urls.append(url)
        body = None
        for attempt, text in enumerate(responses.get(url, [None])[:3], start=1):
            attempts.append((url, len(visited_urls), attempt, text))
            with suppress(ValueError):
                if isinstance(body := json.loads(text or ""), dict):
                    break
        has_entries = isinstance(body, dict) and body.get("entry")
        next_url = has_entries and next(
            (
                link["url"]
                for link in body.get("link", [])
                if link["relation"] == "next"
            ),
            None,
        )
        url = (
            f"{url.partition('?')[0]}?{next_url.partition('?')[2]}"
            if next_url and keep_address
            else next_url
        )
    return attempts


def test_api_extraction_matches_sequential_pagination(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    responses, initial_requests = defaultdict(dict), set()
    for row in to_dicts(
        run_sql(dataset_dir, "SELECT * FROM bundle_pages ORDER BY fetch_id")
    ):
        key = tuple(row[column] for column in bundles.EXTRACTION_KEYS)
        responses[key].setdefault(row["api_url_or_params"], []).append(
            row["bundle_json"]
        )
        initial_requests |= (
            {(key, row["api_url_or_params"])} if row["page_number"] == 1 else set()
        )
    actual = to_sorted_tuples(
        api_extraction(spark, dataset_dir),
        *bundles.REQUEST_KEYS,
        "page_number",
        "attempt",
        "bundle_json",
    )
    assert actual == sort_rows(
        (*key, *row)
        for key, url in initial_requests
        for row in fetch_pages(responses[key], url)
    )


def test_search_extraction_matches_sequential_pagination(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    responses, expected = defaultdict(list), set()
    for row in to_dicts(
        run_sql(dataset_dir, "SELECT * FROM api_responses ORDER BY response_id")
    ):
        responses[row["request_url"]].append(
            row["bundle_json"] if row["http_status"] == 200 else None
        )
    for search in to_dicts(run_sql(dataset_dir, "SELECT * FROM api_searches")):
        params = {
            "_count": 20,
            "_lastUpdated": f"ge{search['load_date'] - timedelta(2)}",
            "_sort": "-_lastUpdated",
        }
        params |= dict(
            pair.split("=")
            for pair in (search["extra_params"] or "").split("&")
            if pair
        )
        url = f"{search['base_url']}/{search['resource_type']}?" + "&".join(
            f"{k}={v}" for k, v in params.items()
        )
        expected |= {
            (str(search["load_date"]), *row)
            for row in fetch_pages(responses, url, keep_address=True)
        }
    columns = (
        "load_date",
        "api_url_or_params",
        "page_number",
        "attempt",
        "bundle_json",
    )
    assert max(row[2] for row in expected) > 5
    assert to_sorted_tuples(
        search_extraction(spark, dataset_dir), *columns
    ) == sort_rows(expected)
