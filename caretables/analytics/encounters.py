"""Encounter analytics over the gold fact tables: timelines, episodes, readmissions and daily census."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretables.functions.text import is_non_empty
from caretables.functions.times import elapsed_seconds, to_utc_date
from caretables.layers.gold import INPATIENT_CLASS
from caretables.operators.asof import with_running_event_aggregates
from caretables.operators.intervals import sessionize_intervals
from caretables.operators.lookup import join_dimension
from caretables.operators.ordered import SlicedWindow, max_before, min_after, sum_before
from caretables.operators.stack import union_with_label
from caretables.sources.scratch import checkpoint_df

READMISSION_WINDOW = timedelta(days=30)
EPISODE_GAP = timedelta(hours=48)


def build_patient_timeline(
    encounters: DataFrame, conditions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Number each patient's timestamped events chronologically and add the calendar days since the previous event."""
    facts_by_kind = {
        "encounter": encounters.select(
            "encounter_id", "patient_id", "encounter_start", "encounter_type"
        ),
        "condition": conditions.select(
            "condition_id", "patient_id", "onset_datetime", "condition_name"
        ),
        "observation": observations.select(
            "observation_id", "patient_id", "obs_datetime", "obs_name"
        ),
    }
    columns = ("event_id", "patient_id", "event_time", "label")
    events = union_with_label(
        {kind: facts.toDF(*columns) for kind, facts in facts_by_kind.items()}, "kind"
    )
    valid_events = events.filter(
        is_non_empty("patient_id") & F.col("event_time").isNotNull()
    )
    numbered_events = SlicedWindow(
        ["patient_id"], ["event_time", "kind_order", "event_id"]
    ).scan(
        valid_events.withColumn(
            "kind_order", F.array_position(F.lit(list(facts_by_kind)), F.col("kind"))
        ),
        earlier=sum_before(F.lit(1)),
        previous_time=max_before("event_time"),
    )
    return numbered_events.select(
        *events.columns,
        (F.col("earlier") + 1).alias("event_number"),
        F.datediff(to_utc_date("event_time"), to_utc_date("previous_time")).alias(
            "days_since_previous"
        ),
    )


def summarize_encounter_activity(
    encounters: DataFrame, observations: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Aggregate observations and conditions per encounter."""
    encounter_periods = checkpoint_df(
        encounters.select(
            "encounter_id",
            "patient_id",
            "encounter_class",
            "encounter_start",
            "encounter_end",
        )
    )
    readings = observations.filter("encounter_id IS NOT NULL").select(
        "encounter_id", "obs_code", "obs_datetime"
    )
    is_outside_period = F.expr(
        "obs_datetime < encounter_start OR obs_datetime > encounter_end"
    )
    observation_stats = (
        join_dimension(readings, encounter_periods, ["encounter_id"], "inner")
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("obs_code").alias("distinct_measures"),
            F.count_if(is_outside_period).alias("outside_period"),
            F.min("obs_datetime").alias("first_observation_at"),
        )
    )
    code_counts = conditions.groupBy("encounter_id", "condition_code").count()
    condition_stats = code_counts.groupBy("encounter_id").agg(
        F.sum("count").alias("conditions"),
        F.sort_array(F.collect_list("condition_code")).alias("condition_codes"),
    )
    return (
        encounter_periods.drop("encounter_start", "encounter_end")
        .join(observation_stats, "encounter_id", "left")
        .join(condition_stats, "encounter_id", "left")
        .fillna(
            0, ["observations", "distinct_measures", "outside_period", "conditions"]
        )
        .withColumn("condition_codes", F.coalesce("condition_codes", F.array()))
    )


def flag_readmissions(
    encounters: DataFrame, window: timedelta = READMISSION_WINDOW
) -> DataFrame:
    """Match each finished inpatient stay to the patient's first such stay starting after discharge.

    Adds ``next_encounter_id``, ``next_start`` and a ``readmitted`` flag for admissions within ``window``.
    """
    stays = checkpoint_df(
        encounters.filter(
            is_non_empty("patient_id") & (F.col("encounter_class") == INPATIENT_CLASS)
        ).filter("encounter_status = 'finished' AND encounter_start <= encounter_end")
    )
    admissions = stays.selectExpr(
        "patient_id",
        "encounter_start",
        "struct(encounter_start AS next_start, encounter_id AS next_encounter_id) AS admission",
    )
    with_next_admission = with_running_event_aggregates(
        stays,
        admissions,
        ["patient_id"],
        "encounter_end",
        "encounter_start",
        next=min_after("admission"),
    )
    is_within_window = (
        elapsed_seconds("encounter_end", "next.next_start") <= window.total_seconds()
    )
    return with_next_admission.select(
        *stays.columns,
        "next.*",
        F.coalesce(is_within_window, F.lit(False)).alias("readmitted"),
    )


def build_care_episodes(
    encounters: DataFrame, max_gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionize each patient's encounters into episodes, merging those that overlap or are within ``max_gap``.

    An encounter whose end is null or precedes its start is treated as having zero duration.
    """
    valid_encounters = encounters.filter(
        is_non_empty("patient_id") & F.col("encounter_start").isNotNull()
    )
    intervals = valid_encounters.groupBy("patient_id", "encounter_start").agg(
        F.max(F.greatest("encounter_start", "encounter_end")).alias("end"),
        F.count("*").alias("encounters"),
        F.bool_or(F.col("encounter_class").eqNullSafe(INPATIENT_CLASS)).alias(
            "inpatient"
        ),
    )
    sessionized = sessionize_intervals(
        intervals, ["patient_id"], "encounter_start", "end", max_gap, "episode_number"
    )
    return sessionized.groupBy(
        "patient_id", F.col("episode_number").cast("int").alias("episode_number")
    ).agg(
        F.min("encounter_start").alias("episode_start"),
        F.max("end").alias("episode_end"),
        F.sum("encounters").alias("encounters"),
        F.bool_or("inpatient").alias("inpatient"),
    )


def compute_daily_census(encounters: DataFrame, end_date: date) -> DataFrame:
    """Count open encounters and distinct patients per day and encounter class, through ``end_date``.

    Each encounter contributes two deltas regardless of duration: +1 on its start date and -1 the day after
    its end. Deltas are summed per day before windowing, so each window partition has at most one row per day.
    """
    class_window = Window.partitionBy("encounter_class").orderBy("day")
    daily_deltas = (
        _compute_census_deltas(encounters, end_date)
        .groupBy("encounter_class", "day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("started", "ended", "change", "patient_change")
            ]
        )
    )
    running_totals = daily_deltas.withColumns(
        {
            "present": F.sum("change").over(class_window),
            "patients": F.sum("patient_change").over(class_window),
            "until": F.coalesce(
                F.date_sub(F.lead("day").over(class_window), 1), F.lit(end_date)
            ),
        }
    )
    daily_census = running_totals.filter("present > 0").withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
    )
    return daily_census.selectExpr(
        "date_add(day, offset) AS census_date",
        "encounter_class",
        "present",
        "IF(offset = 0, started, 0) AS started",
        "IF(offset = 0, ended, 0) AS ended",
        "patients",
    )


def _compute_census_deltas(encounters: DataFrame, end_date: date) -> DataFrame:
    """Compute the net change in open encounters and in patient count (+1, 0 or -1) per patient, class and day."""
    valid_encounters = encounters.filter(
        """encounter_start IS NOT NULL AND IF(encounter_end IS NULL, encounter_status = 'in-progress',
           encounter_status IN ('finished', 'in-progress') AND encounter_start <= encounter_end)"""
    ).withColumns(
        {
            "first_day": to_utc_date("encounter_start"),
            "last_day": to_utc_date("encounter_end"),
        }
    )
    deltas = valid_encounters.selectExpr(
        "patient_id",
        "encounter_class",
        """stack(3, first_day, 1, 0, 1,
                    last_day, 0, 1, 0,
                    date_add(last_day, 1), 0, 0, -1) AS (day, started, ended, change)""",
    )
    daily_deltas = (
        deltas.filter(F.col("day") <= end_date)
        .groupBy("patient_id", "encounter_class", "day")
        .agg(*[F.sum(name).alias(name) for name in ("started", "ended", "change")])
    )
    open_count = F.sum("change").over(
        Window.partitionBy("patient_id", "encounter_class").orderBy("day")
    )
    patient_delta = (open_count > 0).cast("int") - (open_count > F.col("change")).cast(
        "int"
    )
    return daily_deltas.withColumn(
        "patient_change", F.when(is_non_empty("patient_id"), patient_delta).otherwise(0)
    )
