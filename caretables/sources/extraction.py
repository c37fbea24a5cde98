"""Extract paginated search results from multiple FHIR servers in parallel.

Each search is a DataFrame row. Every iteration fetches the current page of all searches on the executors and
writes the responses to shared storage. Their next links become the requests for the following iteration.
"""

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretables.functions.documents import with_json_fields
from caretables.operators.lookup import join_dimension
from caretables.resources import RESOURCES
from caretables.schemas import PAGE_SCHEMA
from caretables.sources.bundles import EXTRACTION_KEYS, REQUEST_KEYS, with_paging
from caretables.sources.scratch import create_scratch_folder, stage_df

# Per-search and per-request limits.
PAGE_SIZE = 20
LOOKBACK_DAYS = 3
MAX_ATTEMPTS = 3
TIMEOUT_SECONDS = 30
BACKOFF_SECONDS = 2

# Maximum concurrent requests across all servers.
MAX_CONNECTIONS = 8

# Pagination stop reasons. Only LAST_PAGE means that every page was read.
LAST_PAGE = "last page"
UNREADABLE_PAGE = "unreadable page"
LINK_ON_EMPTY_PAGE = "link on an empty page"
FOREIGN_LINK = "link to another server"
REPEATED_LINK = "link followed before"
PAGE_LIMIT = "page limit"

_UNREADABLE_BODY = "unreadable body"

# Maps requests (REQUEST_KEYS rows) to one row per attempt, with `attempt`, `bundle_json` and the `failure` reason.
Transport = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Paging:
    """Pagination settings. Next links are followed until exhausted, or up to ``max_pages`` if set.

    A server behind a proxy may return links to its internal address. For a link to another host, only
    the query string is used and is appended to the request's endpoint; ``keep_address`` applies this to
    every link. Requests, and therefore credentials, are never sent to another host.
    """

    max_pages: int | None = None
    keep_address: bool = False

    def follow(self, link: Column, request_url: Column) -> Column:
        """Resolve an absolute or relative link to a URL on the same server, or null if that is not possible."""
        endpoint, query_string = F.substring_index(
            request_url, "?", 1
        ), F.regexp_extract(link, r"^[^#?]*(\?[^#]*)", 1)
        request_origin, link_origin = (
            F.regexp_extract(url, r"^[^/?#]*//[^/?#]*", 0)
            for url in (request_url, link)
        )
        is_cross_origin = (link_origin != "") & (
            F.lower(link_origin) != F.lower(request_origin)
        )
        reuse_endpoint = (
            is_cross_origin | link.startswith("?") | F.lit(self.keep_address)
        )
        return (
            F.when(
                reuse_endpoint & (query_string != ""), F.concat(endpoint, query_string)
            )
            .when(link_origin != "", F.when(~is_cross_origin, link))
            .when(link.startswith("/"), F.concat(request_origin, link))
            .otherwise(F.concat(F.regexp_extract(endpoint, ".*/", 0), link))
        )


def build_searches(
    servers_df: DataFrame, started_at: datetime, extra_params: str | None = None
) -> DataFrame:
    """Build one search per resource type and ``base_url``, as input for ``build_initial_requests``."""
    started_at = started_at.astimezone(timezone.utc).replace(tzinfo=None)
    return servers_df.select(
        "base_url",
        F.explode(F.lit([resource.name for resource in RESOURCES])).alias(
            "resource_type"
        ),
        F.lit(started_at.date()).alias("load_date"),
        F.lit(started_at.isoformat(timespec="microseconds")).alias(
            "extraction_timestamp"
        ),
        F.lit(extra_params).cast("string").alias("extra_params"),
    )


def build_initial_requests(
    searches_df: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build the first request of each search: latest updates first, with a default lookback of three days.

    A search's ``extra_params`` are URL-encoded pairs joined by ``&``. They override default parameters
    of the same name and are otherwise appended.
    """
    lower_bound = (
        F.lit(start_date) if start_date else F.date_sub("load_date", LOOKBACK_DAYS - 1)
    )
    upper_bound_param = f"&_lastUpdated=le{end_date}" if end_date else ""
    default_params = {
        "_count": F.lit(str(page_size)),
        "_lastUpdated": F.concat(
            F.lit("ge"), lower_bound.cast("string"), F.lit(upper_bound_param)
        ),
        "_sort": F.lit("-_lastUpdated"),
    }
    extra_params = F.array_remove(F.split("extra_params", "&"), "")

    def resolve_param(name: str) -> Column:
        overrides = F.filter(
            extra_params, lambda pair: F.substring_index(pair, "=", 1) == name
        )
        return F.when(F.size(overrides) > 0, overrides).otherwise(
            F.array(F.concat(F.lit(f"{name}="), default_params[name]))
        )

    remaining_params = F.filter(
        extra_params,
        lambda pair: ~F.substring_index(pair, "=", 1).isin(*default_params),
    )
    query_string = F.concat_ws(
        "&", *map(resolve_param, default_params), remaining_params
    )
    url = F.format_string(
        "%s/%s?%s", F.rtrim("base_url", F.lit("/")), "resource_type", query_string
    )
    return searches_df.select(
        *[F.col(name).cast("string") for name in EXTRACTION_KEYS],
        url.alias("api_url_or_params"),
    )


def fetch_pages(
    initial_requests_df: DataFrame, transport: Transport, paging: Paging = Paging()
) -> DataFrame:
    """Paginate all searches and return each response as a landed page, with ``attempt`` and ``readable`` columns.

    Failed attempts record the cause in ``failure``. The last attempt of each search records the
    stop reason in ``ending``.
    """
    spark = initial_requests_df.sparkSession
    staging_dir = create_scratch_folder(spark, "answers")
    requests_df = initial_requests_df.select(*REQUEST_KEYS).distinct()
    for page_number in count(1):
        current_pages_df = _with_next_request(
            transport(requests_df), paging
        ).withColumn("page_number", F.lit(page_number))
        current_pages_df.write.mode("append").parquet(staging_dir)
        responses_df = spark.read.schema(current_pages_df.schema).parquet(staging_dir)
        next_links_df = responses_df.filter("next_request IS NOT NULL").selectExpr(
            *EXTRACTION_KEYS, "next_request AS api_url_or_params"
        )
        requests_df, counts = stage_df(
            next_links_df.subtract(responses_df.select(*REQUEST_KEYS))
        )
        if not counts["rows"] or page_number == paging.max_pages:
            break

    # Request hash with the attempt number in the low bits: unique without a counter, and higher for each retry.
    fetch_id = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(*REQUEST_KEYS), 5), 4
    ) + F.col("attempt")
    pages_df = _with_stop_reason(responses_df).withColumn("fetch_id", fetch_id)
    return pages_df.select(
        *PAGE_SCHEMA.names, "attempt", "readable", "failure", "ending"
    )


def http_transport(
    max_connections: int = MAX_CONNECTIONS,
    max_attempts: int = MAX_ATTEMPTS,
    timeout: float = TIMEOUT_SECONDS,
    backoff: float = BACKOFF_SECONDS,
    open_url: Callable = urllib.request.urlopen,
) -> Transport:
    """Build a transport that fetches pages on the executors, ``max_connections`` at a time, with linear retry backoff.

    ``open_url`` has the same signature as ``urlopen``; override it to add authentication.
    """

    def send_request(url: str) -> tuple[str | None, str | None]:
        body = None
        try:
            request = urllib.request.Request(
                url, headers={"Accept": "application/fhir+json"}
            )
            with open_url(request, timeout=timeout) as response:
                body = response.read().decode()
            return body, (
                None if isinstance(json.loads(body), dict) else _UNREADABLE_BODY
            )
        except urllib.error.HTTPError as error:
            return None, f"HTTP {error.code}"
        except (OSError, http.client.HTTPException) as error:
            return None, type(error.__context__ or error).__name__
        except ValueError:
            return body, _UNREADABLE_BODY

    def fetch_with_retries(request: dict) -> Iterator[dict]:
        for retry_count in range(max_attempts):
            time.sleep(backoff * retry_count)
            body, failure = send_request(request["api_url_or_params"])
            yield request | {
                "attempt": retry_count + 1,
                "bundle_json": body,
                "failure": failure,
            }
            if failure is None:
                return

    column_types = dict.fromkeys(
        [*REQUEST_KEYS, "bundle_json", "failure"], pa.string()
    ) | {"attempt": pa.int32()}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(fetch_with_retries(request)), pa.schema(column_types)
                )

    response_schema = ", ".join(
        f"{name} {'int' if name == 'attempt' else 'string'}" for name in column_types
    )
    return lambda requests_df: requests_df.repartition(
        max_connections, "api_url_or_params"
    ).mapInArrow(fetch_partition, response_schema)


def replay_transport(
    responses_df: DataFrame,
    join_keys: Sequence[str] = REQUEST_KEYS,
    max_attempts: int = MAX_ATTEMPTS,
) -> Transport:
    """Build a transport that replays recorded responses, to rerun an extraction offline.

    The n-th attempt gets the n-th response matching on ``join_keys``, ordered by ``fetch_id``. Recordings may
    include ``http_status``, which is null if the server did not respond. Only recorded attempts are returned;
    an unmatched request yields a single row marked as not recorded.
    """
    http_error = F.lit(None).cast("string")
    if "http_status" in responses_df.columns:
        http_error = F.expr(
            "IF(http_status < 400, NULL, coalesce('HTTP ' || http_status, 'no answer'))"
        )
    attempt_window = Window.partitionBy(*join_keys).orderBy("fetch_id")
    attempts_df = with_json_fields(responses_df, "bundle_json", {}).withColumns(
        {
            "bundle_json": F.when(http_error.isNull(), F.col("bundle_json")),
            "failure": F.coalesce(
                http_error, F.when(~F.col("is_object"), _UNREADABLE_BODY)
            ),
            "attempt": F.row_number().over(attempt_window),
        }
    )
    prior_successes = F.count_if(F.isnull("failure")).over(
        attempt_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    replayable_df = attempts_df.withColumn("successes", prior_successes).filter(
        f"successes = 0 AND attempt <= {max_attempts}"
    )
    recorded_df, _ = stage_df(
        replayable_df.select(*join_keys, "attempt", "bundle_json", "failure")
    )
    unmatched_defaults = {
        "attempt": F.coalesce("attempt", F.lit(1)),
        "failure": F.expr("IF(attempt IS NULL, 'not recorded', failure)"),
    }
    return lambda requests_df: requests_df.join(
        recorded_df, list(join_keys), "left"
    ).withColumns(unmatched_defaults)


def _with_next_request(responses_df: DataFrame, paging: Paging) -> DataFrame:
    """Add pagination columns and the ``next_request`` URL, if any, to each response."""
    return with_paging(responses_df).withColumns(
        {
            "failure": F.coalesce(
                "failure", F.when(~F.col("readable"), _UNREADABLE_BODY)
            ),
            "next_request": F.when(
                F.col("entries") > 0,
                paging.follow(F.col("next_url"), F.col("api_url_or_params")),
            ),
        }
    )


def _with_stop_reason(responses_df: DataFrame) -> DataFrame:
    requested_pages_df = responses_df.filter("attempt = 1").selectExpr(
        *EXTRACTION_KEYS,
        "api_url_or_params AS next_request",
        "page_number AS next_page",
    )
    is_last_attempt = F.col("attempt") == F.max("attempt").over(
        Window.partitionBy(*REQUEST_KEYS)
    )
    stop_reason = (
        F.when(~F.col("readable"), F.when(is_last_attempt, UNREADABLE_PAGE))
        .when(F.isnull("next_url"), LAST_PAGE)
        .when(F.col("entries") == 0, LINK_ON_EMPTY_PAGE)
        .when(F.isnull("next_request"), FOREIGN_LINK)
        .when(F.isnull("next_page"), PAGE_LIMIT)
        .when(F.col("next_page") <= F.col("page_number"), REPEATED_LINK)
    )
    return join_dimension(
        responses_df, requested_pages_df, [*EXTRACTION_KEYS, "next_request"]
    ).withColumn("ending", stop_reason)
