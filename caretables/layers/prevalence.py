"""Incrementally update stored condition prevalence from changed cases, without a full re-aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.layers.bronze import KEY_COLUMN
from caretables.layers.gold import CONDITION_GROUP_KEYS, is_active
from caretables.operators.lookup import join_dimension
from caretables.operators.stack import union_by_name
from caretables.sources.scratch import stage_df

# The condition columns needed to compute prevalence.
CASE_COLUMNS = (
    *CONDITION_GROUP_KEYS,
    "patient_id",
    "clinical_status",
    "onset_datetime",
)

_COUNT_COLUMNS = ("total_cases", "unique_patients", "active_cases")
_ONSET_RANGE_COLUMNS = ("earliest_onset", "latest_onset")


def apply_case_changes(
    prevalence_df: DataFrame,
    cases_df: DataFrame,
    added_df: DataFrame,
    replaced_df: DataFrame,
) -> DataFrame:
    """Update ``prevalence_df``, the aggregate of ``cases_df``, by retracting ``replaced_df`` and adding ``added_df``.

    Counts are adjusted by signed deltas. Stored cases are only re-aggregated for patients who gained or
    lost a case in their group, and for groups that lost their earliest or latest onset.
    """
    changes_df = union_by_name(
        [
            added_df.withColumn("sign", F.lit(1)),
            replaced_df.withColumn("sign", F.lit(-1)),
        ]
    )
    active_delta = F.when(is_active(), F.col("sign")).alias("active_cases")
    partial_dfs = [
        prevalence_df.drop(*_ONSET_RANGE_COLUMNS),
        changes_df.select(
            *CONDITION_GROUP_KEYS, F.col("sign").alias("total_cases"), active_delta
        ),
        _compute_patient_deltas(cases_df, changes_df),
        _get_candidate_onsets(
            prevalence_df,
            cases_df.join(replaced_df, KEY_COLUMN, "left_anti"),
            changes_df,
        ),
    ]
    totals_df = (
        union_by_name(partial_dfs)
        .groupBy(*CONDITION_GROUP_KEYS)
        .agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS],
            F.min("onset_datetime").alias("earliest_onset"),
            F.max("onset_datetime").alias("latest_onset"),
        )
    )
    return totals_df.filter("total_cases > 0")


def _compute_patient_deltas(cases_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return +1 for each patient who gains their first case in a group, and -1 for each who loses their last."""
    patient_keys = [*CONDITION_GROUP_KEYS, "patient_id"]
    deltas_df = (
        changes_df.filter("patient_id IS NOT NULL")
        .groupBy(*patient_keys)
        .agg(F.sum("sign").alias("gain"))
    )
    nonzero_deltas_df, _ = stage_df(deltas_df.filter("gain <> 0"))
    previous_counts_df = (
        join_dimension(cases_df, nonzero_deltas_df, patient_keys, "left_semi")
        .groupBy(*patient_keys)
        .count()
    )
    delta_sql = "CASE WHEN count IS NULL THEN 1 WHEN count + gain = 0 THEN -1 END AS unique_patients"
    return join_dimension(
        nonzero_deltas_df, previous_counts_df, patient_keys
    ).selectExpr(*CONDITION_GROUP_KEYS, delta_sql)


def _get_candidate_onsets(
    prevalence_df: DataFrame, remaining_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return a subset of the onsets present after the changes that includes each group's earliest and latest."""
    onset_keys = [*CONDITION_GROUP_KEYS, "onset_datetime"]
    bounds_df = prevalence_df.select(
        *CONDITION_GROUP_KEYS,
        F.explode(F.array(*_ONSET_RANGE_COLUMNS)).alias("onset_datetime"),
    )
    deltas_df = (
        changes_df.filter("onset_datetime IS NOT NULL")
        .groupBy(*onset_keys)
        .agg(F.sum("sign").alias("gain"))
    )
    retracted_bounds_df = join_dimension(
        bounds_df, deltas_df.filter("gain < 0"), onset_keys, "left_semi"
    )
    stale_groups_df, counts = stage_df(
        retracted_bounds_df.select(*CONDITION_GROUP_KEYS)
    )
    candidate_dfs = [
        changes_df.filter("sign = 1").select(*onset_keys),
        join_dimension(bounds_df, stale_groups_df, CONDITION_GROUP_KEYS, "left_anti"),
    ]
    if counts["rows"]:
        candidate_dfs.append(
            join_dimension(
                remaining_df, stale_groups_df, CONDITION_GROUP_KEYS, "left_semi"
            ).select(*onset_keys)
        )
    return union_by_name(candidate_dfs)
