"""Read externally produced JSON Lines exports, stored in one directory per resource type."""

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretables.functions.documents import with_json_fields
from caretables.functions.times import get_run_time
from caretables.resources import Resource
from caretables.schemas import RAW_SCHEMA


def read_export(
    spark: SparkSession,
    export_dir: str,
    resource: Resource,
    load_date: date,
    source_url: str,
) -> DataFrame | None:
    """Recursively read ``export_dir/<resource>`` as raw records. Return None if the directory does not exist."""
    try:
        lines_df = spark.read.text(
            f"{export_dir}/{resource.folder}", lineSep="\n", recursiveFileLookup=True
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return to_raw_records(lines_df, resource, load_date, source_url)


def to_raw_records(
    lines_df: DataFrame, resource: Resource, load_date: date, source_url: str
) -> DataFrame:
    """Convert text lines in the ``value`` column to raw records.

    A line with a ``raw_json`` field is already a raw record. Any other line is a bare resource: it is kept
    verbatim and given default run metadata for ``load_date``. A file may mix both formats.
    """
    defaults = {
        "raw_json": F.col("value"),
        "bundle_id": F.lit(""),
        "page_number": F.lit("1"),
        "extraction_timestamp": F.lit(get_run_time(load_date).isoformat()),
        "api_url_or_params": F.lit(source_url),
        "load_date": F.lit(load_date.isoformat()),
        "resource_type": F.lit(resource.name),
    }
    parsed_df = with_json_fields(
        lines_df, "value", {name: name for name in RAW_SCHEMA.names}
    )
    is_bare_resource = F.isnull("raw_json")
    string_columns = {
        name: F.when(is_bare_resource, default).otherwise(F.col(name))
        for name, default in defaults.items()
    }
    return parsed_df.select(
        *[
            string_columns[field.name].try_cast(field.dataType).alias(field.name)
            for field in RAW_SCHEMA
        ]
    )
