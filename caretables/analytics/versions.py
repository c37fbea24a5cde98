"""Analytics over SCD Type 2 histories: point-in-time snapshots, audit trails and restatements.

A silver history has at most one version per id and load, which bounds the partition size of the unsliced windows here.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretables.functions.text import is_non_empty
from caretables.functions.times import SECONDS_PER_DAY, elapsed_seconds, get_run_time
from caretables.layers import bronze, gold
from caretables.operators.asof import with_running_event_aggregates
from caretables.operators.history import is_valid_at
from caretables.operators.ordered import SlicedWindow, max_before, min_after, sum_before
from caretables.resources import Resource


def build_history_by_extraction_time(raw: DataFrame) -> DataFrame:
    """Version raw records, labelled by ``resource``, by extraction time instead of load date.

    Late-arriving records are ordered correctly and all intraday changes are kept. An id can have any
    number of extraction times, so its records are scanned in slices.
    """
    keys = ["resource", bronze.KEY_COLUMN]
    extractions = (
        bronze.get_valid_records(raw)
        .groupBy(*keys, F.col("extraction_timestamp").alias("scd_start_date"))
        .agg(
            F.max(F.struct("load_date", bronze.HASH_COLUMN))[bronze.HASH_COLUMN].alias(
                bronze.HASH_COLUMN
            )
        )
        .filter("scd_start_date IS NOT NULL")
    )
    time_window = SlicedWindow(keys, ["scd_start_date"])
    with_previous_hash = time_window.scan_slices(
        time_window.slice(extractions),
        before=max_before(F.struct("scd_start_date", bronze.HASH_COLUMN)),
    )
    changes = with_previous_hash.filter(
        ~F.col("before")[bronze.HASH_COLUMN].eqNullSafe(F.col(bronze.HASH_COLUMN))
    )
    versions = time_window.scan_slices(
        changes, earlier=sum_before(F.lit(1)), scd_end_date=min_after("scd_start_date")
    )
    return versions.selectExpr(
        *keys,
        bronze.HASH_COLUMN,
        "scd_start_date",
        "scd_end_date",
        "scd_end_date IS NULL AS scd_is_current",
        "CAST(earlier + 1 AS INT) AS scd_version",
    )


def get_patients_as_of(patient_history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the patient dimension as published by the run on ``as_of_date``, flagging patients changed since."""
    snapshot = patient_history.filter(is_valid_at(get_run_time(as_of_date)))
    return gold.build_patient_profile(
        snapshot, as_of_date, (~F.col("scd_is_current")).alias("changed_since")
    )


def compute_prevalence_restatement(
    condition_history: DataFrame, as_of_time: datetime
) -> DataFrame:
    """Reconcile cases per condition at ``as_of_time`` with current counts, showing additions and reclassifications."""
    group_key = F.expr(
        "struct(code_value AS condition_code, code_display AS condition_name, code_system AS condition_code_system)"
    )
    state = F.struct(group_key.alias("group"), gold.is_active().alias("active"))
    cases = condition_history.groupBy(bronze.KEY_COLUMN).agg(
        F.max(F.when(is_valid_at(as_of_time), state)).alias("old"),
        F.max(F.when(F.col("scd_is_current"), state)).alias("new"),
    )
    unpivoted = cases.selectExpr(
        "old IS NULL AS is_added",
        "NOT old.group <=> new.group AS moved",
        "stack(2, false, old, true, new) AS (now, state)",
    )
    count_predicates = {
        "cases_then": "NOT now",
        "cases_now": "now",
        "active_then": "NOT now AND state.active",
        "active_now": "now AND state.active",
        "added": "is_added",
        "moved_in": "now AND moved AND NOT is_added",
        "moved_out": "NOT now AND moved",
    }
    grouped = (
        unpivoted.filter("state IS NOT NULL")
        .select("state.group.*", "*")
        .groupBy(*gold.CONDITION_GROUP_KEYS)
    )
    return grouped.agg(
        *[
            F.count_if(F.expr(predicate)).alias(name)
            for name, predicate in count_predicates.items()
        ]
    )


def join_observations_to_patients_as_of(
    observation_history: DataFrame, patient_history: DataFrame
) -> DataFrame:
    """Join each observation version to the patient version that was valid when the observation was loaded."""
    observations = observation_history.selectExpr(
        "fhir_id AS observation_id",
        "scd_version AS observation_version",
        "scd_start_date AS loaded_at",
        "patient_id",
    )
    patients = patient_history.filter(is_non_empty("fhir_id")).selectExpr(
        "fhir_id AS patient_id",
        "scd_start_date",
        "struct(scd_start_date, scd_version AS patient_version, scd_end_date, gender, family_name, active) AS version",
    )
    matched = with_running_event_aggregates(
        observations,
        patients,
        ["patient_id"],
        "loaded_at",
        "scd_start_date",
        last=max_before("version"),
    )
    patient_columns = [
        F.when(is_valid_at(F.col("loaded_at")), F.col(name)).alias(name)
        for name in ("patient_version", "gender", "family_name", "active")
    ]
    return matched.select("*", "last.*").select(*observations.columns, *patient_columns)


def field_changes(history: DataFrame, resource: Resource) -> DataFrame:
    """Return an audit trail with one row per version and cleansed field that differs from the previous version."""
    version_window = Window.partitionBy(bronze.KEY_COLUMN).orderBy("scd_version")
    comparisons = [
        F.struct(
            F.lit(name).alias("field"),
            F.lag(name).over(version_window).cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in resource.field_names
    ]
    revisions = history.withColumn("comparisons", F.array(*comparisons)).filter(
        "scd_version > 1"
    )
    changed_fields = revisions.select("*", F.inline("comparisons")).filter(
        "NOT old_value <=> new_value"
    )
    return changed_fields.selectExpr(
        bronze.KEY_COLUMN,
        "scd_version",
        "field",
        "scd_start_date AS changed_at",
        "old_value",
        "new_value",
    )


def summarize_status_transitions(condition_history: DataFrame) -> DataFrame:
    """Count clinical status transitions and compute the mean days spent in the previous status."""
    version_window = Window.partitionBy(bronze.KEY_COLUMN).orderBy("scd_version")
    with_previous_status = condition_history.withColumn(
        "from_status", F.lag("clinical_status").over(version_window)
    )
    status_starts = with_previous_status.filter(
        "scd_version = 1 OR NOT from_status <=> clinical_status"
    )
    days_in_status = (
        elapsed_seconds(F.lag("scd_start_date").over(version_window), "scd_start_date")
        / SECONDS_PER_DAY
    )
    transitions = status_starts.withColumn("days_held", days_in_status).filter(
        "scd_version > 1"
    )
    return transitions.groupBy(
        "from_status", F.col("clinical_status").alias("to_status")
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct(bronze.KEY_COLUMN).alias("conditions"),
        F.avg("days_held").alias("avg_days_held"),
    )
