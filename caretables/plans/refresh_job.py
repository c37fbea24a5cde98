"""Incremental refresh of the stored patient summary, recomputing only the affected patients."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.layers import silver
from caretables.layers.gold import PATIENT_SUMMARY
from caretables.operators.history import is_valid_at
from caretables.operators.lookup import join_dimension
from caretables.operators.stack import union_by_name
from caretables.plans import gold_job
from caretables.plans.merging import replace_keys
from caretables.plans.runlog import Event, log_events
from caretables.resources import PATIENT, Resource
from caretables.sources.lake import Lake
from caretables.sources.scratch import stage_df


def restore_patient_summary(lake: Lake, snapshot_time: datetime, as_of: date) -> int:
    """Overwrite the patient summary using the silver versions that were valid at ``snapshot_time``."""
    snapshots = {
        resource: history.filter(is_valid_at(snapshot_time))
        for resource, history in gold_job.read_histories(lake).items()
    }
    return lake.gold(PATIENT_SUMMARY.name).overwrite(
        PATIENT_SUMMARY.build(snapshots, as_of)
    )


def refresh_patient_summary(lake: Lake, built_at: datetime, as_of: date) -> DataFrame:
    """Upsert the patients whose summary has changed since ``built_at`` and return them with a ``change`` column.

    ``as_of`` must be the date used to compute the stored ages, because unaffected patients are not recomputed.
    """
    affected_patients, _ = stage_df(
        _get_affected_patients(gold_job.read_histories(lake), built_at)
    )
    source_dfs = {
        resource: _read_current_patient_rows(affected_patients, lake, resource)
        for resource in PATIENT_SUMMARY.sources
    }
    table = lake.gold(PATIENT_SUMMARY.name)
    stored_df = table.read().join(affected_patients, "patient_id", "left_semi")
    changed_df, counts = stage_df(
        _diff_summaries(PATIENT_SUMMARY.build(source_dfs, as_of), stored_df)
    )
    stored_days_expr = (
        "IF(change = 'update', CAST(array() AS ARRAY<DATE>), NULL) AS stored_days"
    )
    replace_keys(
        table,
        changed_df.selectExpr("* EXCEPT (change)", stored_days_expr),
        "patient_id",
    )
    gold_job.register_views(lake, [PATIENT_SUMMARY])
    log_events(
        lake,
        [
            Event(
                PATIENT_SUMMARY.name,
                gold_job.LAYER,
                counts["rows"],
                message="refreshed",
            )
        ],
    )
    return changed_df


def _get_affected_patients(
    histories: Mapping[Resource, DataFrame], built_at: datetime
) -> DataFrame:
    """Return the ids of patients with a version opened or closed after ``built_at``.

    Closed versions are included so that a reassigned fact also affects its previous patient.
    """
    is_changed = (F.col("scd_start_date") > built_at) | (
        F.col("scd_end_date") > built_at
    )
    patient_id_dfs = [
        history.filter(is_changed).select(
            F.col(_patient_column(resource)).alias("patient_id")
        )
        for resource, history in histories.items()
    ]
    return union_by_name(patient_id_dfs).dropna().distinct()


def _read_current_patient_rows(
    patients: DataFrame, lake: Lake, resource: Resource
) -> DataFrame:
    join_key = _patient_column(resource)
    patient_ids = patients.toDF(join_key)
    return join_dimension(
        silver.get_current_versions(lake.silver(resource).read()),
        patient_ids,
        [join_key],
        "left_semi",
    )


def _patient_column(resource: Resource) -> str:
    return "fhir_id" if resource == PATIENT else "patient_id"


def _diff_summaries(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    row_struct = F.struct(*new_df.columns)
    joined_df = new_df.join(
        stored_df.select("patient_id", row_struct.alias("before")), "patient_id", "left"
    )
    change_type = F.when(F.col("before").isNull(), "insert").when(
        F.col("before") != row_struct, "update"
    )
    return joined_df.select(*new_df.columns, change_type.alias("change")).filter(
        "change IS NOT NULL"
    )
