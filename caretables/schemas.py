"""Explicit schemas for all file inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# One landed server response. A retried request lands again with a higher fetch_id.
PAGE_SCHEMA = (
    StructType()
    .add("fetch_id", LongType())
    .add("resource_type", StringType())
    .add("load_date", StringType())
    .add("extraction_timestamp", StringType())
    .add("page_number", IntegerType())
    .add("api_url_or_params", StringType())
    .add("bundle_json", StringType())
)

# The fields parsed from a response body. Links and entries remain JSON strings to avoid data loss.
BUNDLE_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("link", ArrayType(StringType()))
    .add("entry", ArrayType(StringType()))
)

# One extracted resource as a JSON string, with its request metadata.
RAW_SCHEMA = (
    StructType()
    .add("raw_json", StringType())
    .add("bundle_id", StringType())
    .add("page_number", IntegerType())
    .add("extraction_timestamp", StringType())
    .add("api_url_or_params", StringType())
    .add("load_date", StringType())
    .add("resource_type", StringType())
)

# One run log event.
LOG_SCHEMA = (
    StructType()
    .add("log_ts", TimestampType())
    .add("resource", StringType())
    .add("layer", StringType())
    .add("records_count", LongType())
    .add("status", StringType())
    .add("message", StringType())
)
