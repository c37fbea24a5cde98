"""Audits of silver histories and gold facts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretables.functions.documents import (
    evaluate_once,
    extract_json_text,
    with_json_equality,
)
from caretables.functions.text import is_non_empty
from caretables.functions.times import parse_time, seconds_between, to_utc_date
from caretables.operators.lookup import join_dimension
from caretables.operators.ordered import SlicedWindow, max_before
from caretables.operators.quantiles import exact_percentiles
from caretables.operators.stack import map_and_union, union_with_label
from caretables.resources import (
    CONDITION,
    ENCOUNTER,
    LAST_UPDATED_PATH,
    OBSERVATION,
    PATIENT,
    Resource,
)

_END_OF_TIME = 2**63 - 1
_VERSION_SUFFIX = r"/_history/[^/]*\z"


def history_integrity(history: DataFrame) -> DataFrame:
    """Return ids with missing, duplicate or invalid versions, a current row count other than one, or time gaps or overlaps."""
    period = F.struct(
        F.unix_micros("scd_start_date").alias("start"),
        F.coalesce(F.unix_micros("scd_end_date"), F.lit(_END_OF_TIME)).alias("end"),
    )
    versions = history.groupBy("fhir_id", period.alias("period"), "scd_version").agg(
        F.count("*").alias("copies"), F.count_if("scd_is_current").alias("current_rows")
    )
    windowed_df = SlicedWindow(["fhir_id"], ["period", "scd_version"]).scan(
        versions, before=max_before("period")
    )
    # Compare a row's first occurrence with the previous period, and each of its duplicates with its own period.
    discontinuity_sql = "sum(IF(before.end {0} period.start, 1, 0) + IF(period.end {0} period.start, copies - 1, 0))"
    version_stats = windowed_df.groupBy("fhir_id", "scd_version").agg(
        F.sum("copies").alias("copies"),
        F.sum("current_rows").alias("current_rows"),
        F.expr(discontinuity_sql.format("<")).alias("time_gaps"),
        F.expr(discontinuity_sql.format(">")).alias("time_overlaps"),
    )
    violation_exprs = {
        "repeated_versions": "sum(copies - 1)",
        "missing_versions": "greatest(max(scd_version), 0) - count_if(scd_version >= 1)",
        "bad_versions": "sum(IF(scd_version < 1, copies, 0))",
        "time_gaps": "sum(time_gaps)",
        "time_overlaps": "sum(time_overlaps)",
    }
    id_stats = version_stats.groupBy("fhir_id").agg(
        F.sum("current_rows").alias("current_rows"),
        *[F.expr(expr).alias(name) for name, expr in violation_exprs.items()],
    )
    return id_stats.filter(
        (F.col("current_rows") != 1) | (F.greatest(*violation_exprs) > 0)
    )


def revision_causes(histories: Mapping[Resource, DataFrame]) -> DataFrame:
    """Count revisions per resource and day by change type: metadata only, flattened field or other."""
    revisions = map_and_union(histories, "resource", _get_revisions)
    compared_df = with_json_equality(
        revisions, "raw_json", "old_json", ignoring="meta", name="is_noise"
    )
    return compared_df.groupBy("resource", "load_date").agg(
        F.count("*").alias("revisions"),
        F.count_if("is_noise").alias("metadata_only"),
        F.count_if(F.expr("NOT is_noise AND fields_differ")).alias("field_changes"),
        F.count_if(F.expr("NOT is_noise AND NOT fields_differ")).alias("other_changes"),
    )


def _get_revisions(history: DataFrame, resource: Resource) -> DataFrame:
    version_window = Window.partitionBy("fhir_id").orderBy("scd_version")
    fields = F.struct(*resource.field_names)
    lag_columns = {
        "old_json": F.lag("raw_json").over(version_window),
        "fields_differ": fields != F.lag(fields).over(version_window),
    }
    return (
        history.withColumns(lag_columns)
        .filter("scd_version > 1")
        .select("load_date", "raw_json", *lag_columns)
    )


def ingestion_latency(histories: Mapping[Resource, DataFrame]) -> DataFrame:
    """Report the latency in seconds from server update to extraction, and the late arrival count, per resource and day."""
    group_keys = ("resource", "load_date")
    versions = union_with_label(histories, "resource").select(
        *group_keys,
        "extraction_timestamp",
        extract_json_text("raw_json", LAST_UPDATED_PATH).alias("last_updated"),
    )
    latency = seconds_between(parse_time("last_updated"), "extraction_timestamp")
    latency_df = versions.withColumn("lag", evaluate_once(latency)).filter(
        "lag IS NOT NULL"
    )
    histogram = latency_df.groupBy(*group_keys, "lag").agg(
        F.count("*").alias("count"),
        F.count_if(F.col("load_date") > to_utc_date("extraction_timestamp")).alias(
            "late"
        ),
    )
    return exact_percentiles(
        histogram,
        group_keys,
        "lag",
        {"median_seconds": 50, "p95_seconds": 95},
        F.sum("count").alias("versions"),
        F.max("lag").alias("max_seconds"),
        F.sum("late").alias("landed_late"),
    ).select(
        *group_keys,
        "versions",
        "median_seconds",
        "p95_seconds",
        "max_seconds",
        "landed_late",
    )


def link_integrity(current_dfs: Mapping[Resource, DataFrame]) -> DataFrame:
    """Audit referential integrity by counting links from current facts to patients and encounters per outcome."""
    links = _get_fact_links(current_dfs).drop("fhir_id")
    targets = union_with_label(
        {
            PATIENT: current_dfs[PATIENT].selectExpr("fhir_id AS target_id"),
            ENCOUNTER: current_dfs[ENCOUNTER].selectExpr(
                "fhir_id AS target_id", "patient_id AS target_patient"
            ),
        },
        "target",
    )
    outcome = F.expr("""CASE WHEN target_id IS NULL THEN 'missing'
                WHEN target_id = '' THEN 'unparsed'
                WHEN found IS NULL THEN 'orphan'
                WHEN patient_id <> '' AND target_patient NOT IN ('', patient_id) THEN 'other_patient'
                ELSE 'ok' END""")
    link_counts = links.groupBy(*links.columns).count()
    return (
        join_dimension(
            link_counts,
            targets.withColumn("found", F.lit(True)),
            ["target", "target_id"],
        )
        .groupBy("source", "target", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("facts"),
            F.count_distinct(F.nullif("target_id", F.lit(""))).alias("distinct_ids"),
        )
    )


def find_repairable_links(current_dfs: Mapping[Resource, DataFrame]) -> DataFrame:
    """Return orphaned links that resolve once their version suffix is removed (``7/_history/2``), with the corrected id."""
    versioned_links = _get_fact_links(current_dfs).filter(
        F.col("target_id").rlike(_VERSION_SUFFIX)
    )
    targets = union_with_label(
        {resource: current_dfs[resource] for resource in (PATIENT, ENCOUNTER)}, "target"
    )
    target_keys = targets.selectExpr("target", "fhir_id AS target_id")
    orphans = join_dimension(
        versioned_links,
        target_keys.filter(F.col("target_id").rlike(_VERSION_SUFFIX)),
        target_keys.columns,
        "left_anti",
    )
    repaired_df = orphans.withColumn(
        "repaired_id", F.regexp_replace("target_id", _VERSION_SUFFIX, "")
    )
    matched_df = join_dimension(
        repaired_df,
        target_keys.toDF("target", "repaired_id"),
        ["target", "repaired_id"],
        "left_semi",
    )
    return matched_df.select("source", "fhir_id", "target", "target_id", "repaired_id")


def _get_fact_links(current_dfs: Mapping[Resource, DataFrame]) -> DataFrame:
    def explode_links(df: DataFrame, resource: Resource) -> DataFrame:
        link_structs = [
            F.expr(f"struct('{link.target}' AS target, {link.name} AS target_id)")
            for link in resource.links
        ]
        return df.select("fhir_id", "patient_id", F.inline(F.array(*link_structs)))

    return map_and_union(
        {resource: df for resource, df in current_dfs.items() if resource.links},
        "source",
        explode_links,
    )


def find_implausible_times(
    current_dfs: Mapping[Resource, DataFrame], as_of: date
) -> DataFrame:
    """Return current facts with implausible timestamps, one row per fact and ``problem``.

    The problems are ``before_birth`` (before the patient's birth date), ``in_future`` (on a day after ``as_of``)
    and, for encounters, ``ends_before_start`` and ``ends_in_future`` (finished, but ending after ``as_of``).
    """
    encounter_end_exprs = ("period_end", "status = 'finished' AS finished")
    event_times = {
        ENCOUNTER: current_dfs[ENCOUNTER].selectExpr(
            "fhir_id", "patient_id", "period_start AS happened_at", *encounter_end_exprs
        ),
        OBSERVATION: current_dfs[OBSERVATION].selectExpr(
            "fhir_id", "patient_id", "effective_dt AS happened_at"
        ),
        CONDITION: current_dfs[CONDITION].selectExpr(
            "fhir_id", "patient_id", "onset_datetime AS happened_at"
        ),
    }
    birth_dates = (
        current_dfs[PATIENT]
        .filter(is_non_empty("fhir_id"))
        .selectExpr("fhir_id AS patient_id", "birth_date")
    )
    problems = F.array(
        F.when(to_utc_date("happened_at") < F.col("birth_date"), "before_birth"),
        F.when(to_utc_date("happened_at") > as_of, "in_future"),
        F.when(F.col("period_end") < F.col("happened_at"), "ends_before_start"),
        F.when(
            F.col("finished") & (to_utc_date("period_end") > as_of), "ends_in_future"
        ),
    )
    facts = join_dimension(
        union_with_label(event_times, "resource"), birth_dates, ["patient_id"]
    )
    flagged_df = facts.select(
        "resource",
        "fhir_id",
        F.explode(problems).alias("problem"),
        "patient_id",
        "happened_at",
    )
    return flagged_df.filter("problem IS NOT NULL")


def find_late_arriving_patients(
    patient_history: DataFrame, fact_histories: Mapping[Resource, DataFrame]
) -> DataFrame:
    """Return patients that were loaded after the first fact referencing them, or have not been loaded at all."""
    facts_per_day = (
        map_and_union(fact_histories, "resource", _get_first_patient_references)
        .groupBy("patient_id", "day")
        .count()
    )
    first_versions = patient_history.filter("scd_version = 1")
    patient_load_dates = first_versions.selectExpr(
        "fhir_id AS patient_id", "load_date AS patient_load_date"
    )
    early_facts = facts_per_day.join(patient_load_dates, "patient_id", "left").filter(
        "coalesce(day < patient_load_date, true)"
    )
    return early_facts.groupBy("patient_id", "patient_load_date").agg(
        F.min("day").alias("first_fact_date"),
        F.sum("count").alias("early_facts"),
        F.datediff("patient_load_date", F.min("day")).alias("wait_days"),
    )


def _get_first_patient_references(history: DataFrame, _: Resource) -> DataFrame:
    return (
        history.filter(is_non_empty("patient_id"))
        .groupBy("fhir_id", "patient_id")
        .agg(F.min("load_date").alias("day"))
    )


def find_code_name_conflicts(current_dfs: Mapping[Resource, DataFrame]) -> DataFrame:
    """Return codes with multiple display names in current facts, using the most frequent as ``preferred_name``."""
    code_keys = ("resource", "code_system", "code_value")
    coded_facts = union_with_label(current_dfs, "resource").filter(
        "code_value IS NOT NULL"
    )
    counts_by_name = coded_facts.groupBy(*code_keys, "code_display").count()
    name_frequency = F.when(F.col("code_display").isNotNull(), F.col("count"))
    sort_key = F.when(name_frequency > 0, F.struct(-name_frequency, "code_display"))
    code_stats = counts_by_name.groupBy(*code_keys).agg(
        F.count("code_display").alias("names"),
        F.sum("count").alias("facts"),
        F.min_by("code_display", sort_key).alias("preferred_name"),
        (F.sum(name_frequency) - F.max(name_frequency)).alias("other_name_facts"),
    )
    return code_stats.filter("names > 1")
