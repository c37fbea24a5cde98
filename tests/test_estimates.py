"""Test that sketch estimates match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, datetime
from random import Random

from caretables.analytics import sketches
from caretables.queries import analyses
from caretables.queries.statements import build_statement
from caretables.sources.local import create_local_df
from tests.comparing import to_dicts, run_sql, to_sorted_tuples

OBSERVATION_FACT_SCHEMA = "patient_id string, obs_code_system string, obs_code string, unit string, obs_datetime timestamp"


def test_monthly_and_yearly_distinct_patient_estimates_are_within_tolerance(
    spark, data_dir
):
    dataset_dir = str(data_dir / "sf0.1")
    patients_by_group = {}
    counts = Counter()
    for fact in to_dicts(
        run_sql(dataset_dir, build_statement("gold_observation_fact"))
    ):
        if fact["patient_id"] and fact["obs_code"] is not None and fact["obs_datetime"]:
            group_key = (
                fact["obs_code"],
                fact["obs_datetime"].year * 12 + fact["obs_datetime"].month,
            )
            patients_by_group.setdefault(group_key, set()).add(fact["patient_id"])
            counts[group_key] += 1

    estimates = to_sorted_tuples(analyses.approx_active_patients(spark, dataset_dir))
    assert len(estimates) == len(patients_by_group)
    for (
        code,
        month_start,
        observation_count,
        month_estimate,
        year_estimate,
    ) in estimates:
        month = month_start.year * 12 + month_start.month
        year_patients = set().union(
            *[
                patients_by_group.get((code, window_month), ())
                for window_month in range(month - 11, month + 1)
            ]
        )
        assert observation_count == counts[code, month]
        for estimate, exact in (
            (month_estimate, len(patients_by_group[code, month])),
            (year_estimate, len(year_patients)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_trailing_year_counts_distinct_patients_over_calendar_months(spark):
    patient_months = [
        ("a", 2023, 1),
        ("b", 2023, 2),
        ("a", 2023, 12),
        ("b", 2023, 12),
        ("c", 2024, 12),
        ("", 2024, 12),
    ]
    rows = [
        (patient_id, None, "L", None, datetime(year, month, 28, 23))
        for patient_id, year, month in patient_months
    ]
    observations_df = create_local_df(
        spark, [*rows, (None, None, "L", None, None)], OBSERVATION_FACT_SCHEMA
    )
    assert to_sorted_tuples(
        sketches.estimate_active_patients(observations_df),
        "obs_month",
        "month_patients",
        "year_patients",
    ) == [
        (date(2023, 1, 1), 1, 1),
        (date(2023, 2, 1), 1, 2),
        (date(2023, 12, 1), 2, 2),
        (date(2024, 12, 1), 1, 1),
    ]


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark):
    rng = Random(1)
    values_by_unit = {
        "mg": sorted(rng.lognormvariate(0, 2) for _ in range(60_000)),
        "g": sorted(float(rng.randrange(3)) for _ in range(500)),
        None: [-1.0],
    }
    rows = [
        ("a", None, "L", unit, None, value)
        for unit, values in values_by_unit.items()
        for value in [*values, None]
    ]
    observations_df = create_local_df(
        spark,
        rng.sample(rows, len(rows)),
        f"{OBSERVATION_FACT_SCHEMA}, numeric_value double",
    )

    estimates = to_sorted_tuples(sketches.estimate_value_quantiles(observations_df))
    assert len(estimates) == len(values_by_unit)
    for _, _, unit, reading_count, min_value, *quantiles, max_value in estimates:
        values = values_by_unit[unit]
        assert (reading_count, min_value, max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for probability, estimate in zip((0.025, 0.5, 0.975), quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = reading_count / 200 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * reading_count
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_patients_and_exclude_infrequent_ones(
    spark, data_dir
):
    dataset_dir = str(data_dir / "sf0.01")
    subjects_sql = f"SELECT resource, patient_id FROM ({build_statement('flat_records')}) WHERE patient_id <> ''"
    counts = Counter(
        tuple(row.values())
        for row in to_dicts(
            run_sql(dataset_dir, f"{subjects_sql} AND resource <> 'Patient'")
        )
    )
    totals = Counter(resource for resource, _ in counts.elements())

    heavy_hitters = to_sorted_tuples(analyses.approx_heavy_patients(spark, dataset_dir))
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    }
    for resource, patient_id, estimate, total in heavy_hitters:
        assert total == totals[resource]
        assert counts[resource, patient_id] >= 0.004 * total
        assert abs(estimate - counts[resource, patient_id]) <= 0.001 * total


def test_heavy_hitter_is_detected_when_patients_outnumber_sketch_counters(spark):
    patient_id_expr = "CASE WHEN id % 200 = 0 THEN 'monitor' WHEN id % 260 = 1 THEN 'frequent' ELSE string(id) END"
    raw_df = spark.range(100_000).selectExpr(
        "'Observation' AS resource",
        f"to_json(struct(id, struct('Patient/' || {patient_id_expr} AS reference) AS subject)) AS raw_json",
        "string(NULL) AS extraction_timestamp",
        "'2024-03-01' AS load_date",
    )
    [(_, patient_id, estimate, total)] = to_sorted_tuples(
        sketches.find_heavy_hitter_patients(raw_df)
    )
    assert (patient_id, total) == ("monitor", 100_000) and abs(estimate - 500) <= 100
