"""Tests for model accuracy on held-out data and robustness to small or empty training sets."""

import logging
import math
from collections.abc import Callable
from datetime import datetime, timedelta
from statistics import fmean

import numpy as np
import pytest

from caretables.models import coding, duration, readmission, segments
from caretables.queries import learning
from caretables.queries.statements import build_statement
from caretables.sources.local import create_local_df
from tests.comparing import to_dicts, run_sql, to_sorted_tuples

ENCOUNTER_SCHEMA = (
    "encounter_id string, patient_id string, encounter_status string, encounter_class string, encounter_type string,"
    " encounter_start timestamp, encounter_end timestamp, duration_hours double"
)


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture
def reports(caplog) -> Callable[[], list]:
    """Return a callable that lists the metrics logged so far by the model queries."""
    caplog.set_level(logging.INFO, learning.__name__)
    return lambda: [
        record.args for record in caplog.records if record.name == learning.__name__
    ]


def test_readmission_model_meets_auc_threshold_and_is_calibrated(
    spark, folder, reports
):
    scored_df = learning.readmission_risk_model(spark, folder)
    stays = to_sorted_tuples(scored_df, "encounter_id", "readmitted", "risk")
    expected = [
        (stay["encounter_id"], stay["readmitted"])
        for stay in to_dicts(run_sql(folder, build_statement("readmissions_30_day")))
        if datetime(2023, 12, 1) <= stay["discharged_at"] < datetime(2024, 4, 19)
    ]
    assert [stay[:2] for stay in stays] == sorted(expected)

    positive_scores, negative_scores = (
        [risk for _, label, risk in stays if label == target]
        for target in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.65
    assert reports() == [(pytest.approx(auc),)]
    assert fmean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(stays), abs=0.08
    )


def test_readmission_features_do_not_leak_data_at_or_after_discharge(spark):
    discharged_at = datetime(2024, 1, 10)

    def make_stay(encounter_id: str, patient_id: str, start: datetime) -> tuple:
        return (
            encounter_id,
            patient_id,
            "finished",
            "IMP",
            None,
            start,
            start + timedelta(days=2),
            48.0,
        )

    stays = [
        make_stay(patient_id, patient_id, discharged_at - timedelta(days=2))
        for patient_id in ("quiet", "later", "earlier")
    ]
    encounters_df = create_local_df(
        spark, [*stays, make_stay("return", "later", discharged_at)], ENCOUNTER_SCHEMA
    )
    onsets = [
        ("later", discharged_at),
        ("earlier", discharged_at - timedelta(seconds=1)),
        (None, None),
    ]
    conditions_df = create_local_df(
        spark, onsets, "patient_id string, onset_datetime timestamp"
    )
    empty_patients_df = create_local_df(
        spark, [], "patient_id string, gender string, age_years long"
    )

    features_df = readmission.build_stay_features(
        encounters_df, empty_patients_df, conditions_df
    ).cache()
    features = dict(features_df.select("encounter_id", "features").collect())
    assert features["quiet"] == features["later"] != features["earlier"]
    single_class_scores_df = readmission.ReadmissionModel.fit(features_df).score(
        features_df
    )
    assert all(
        0 < risk < 0.5 for (risk,) in to_sorted_tuples(single_class_scores_df, "risk")
    )


def test_duration_model_outperforms_constant_baseline(spark, folder, reports):
    facts = to_dicts(run_sql(folder, build_statement("gold_encounter_fact")))
    valid_facts = [
        fact
        for fact in facts
        if fact["encounter_status"] == "finished" and (fact["duration_hours"] or 0) > 0
    ]
    train_durations = [
        fact["duration_hours"]
        for fact in valid_facts
        if fact["encounter_start"] < datetime(2023, 12, 1)
    ]
    log_baseline = fmean(map(math.log, train_durations))

    predictions = to_sorted_tuples(
        learning.encounter_duration_model(spark, folder),
        "duration_hours",
        "predicted_hours",
    )
    assert len(predictions) == len(valid_facts) - len(train_durations)
    model_error = fmean(
        abs(math.log(predicted / actual)) for actual, predicted in predictions
    )
    baseline_error = fmean(
        abs(log_baseline - math.log(actual)) for actual, _ in predictions
    )
    assert model_error <= 0.35 * baseline_error
    assert reports() == [pytest.approx((model_error, baseline_error))]


@pytest.mark.parametrize("hours", [[], [2.0, 2.0], [0.01, 2.0, 600_000.0]])
def test_predicted_duration_is_positive_for_unseen_and_null_features(spark, hours):
    schema = "encounter_class string, encounter_type string, age_years long, duration_hours double"
    train_df = create_local_df(
        spark, [("AMB", str(value), 40, value) for value in hours], schema
    )
    test_df = create_local_df(
        spark, [(None, None, None, 1.0), ("new", "new", -5, 1.0)], schema
    )
    model = duration.DurationModel.fit(duration.build_encounter_features(train_df))
    predictions = to_sorted_tuples(
        model.predict(duration.build_encounter_features(test_df)), "predicted_hours"
    )
    assert [0 < value < math.inf for (value,) in predictions] == [True, True]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_non_empty(spark, data_dir, size, reports):
    rows = np.array(
        to_sorted_tuples(
            learning.patient_segments(spark, str(data_dir / size)),
            *segments.FEATURE_COLUMNS,
            "segment",
        )
    )
    points, labels = np.column_stack([rows[:, 0], np.log1p(rows[:, 1:4])]), rows[:, 4]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {profile["segment"] for profile in reports()} == set(range(6))
    assert len(np.unique(rows, axis=0)) == len(np.unique(points, axis=0))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.33 * (points**2).sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize("ages", [[], [30, 30, None], [30, 30, 70]])
def test_segmentation_handles_fewer_distinct_patients_than_segments(spark, ages):
    schema = "patient_id string, " + ", ".join(
        f"{feature} long" for feature in segments.FEATURE_COLUMNS
    )
    summary_df = create_local_df(
        spark, [(str(i), age, 0, 0, 0) for i, age in enumerate(ages)], schema
    )
    assignments = to_sorted_tuples(
        segments.segment_patients(summary_df), "age_years", "segment"
    )
    assert [age for age, _ in assignments] == [age for age in ages if age]
    assert (
        len({segment for _, segment in assignments})
        == len(set(assignments))
        == len(set(ages) - {None})
    )


def test_code_suggestion_meets_holdout_accuracy_threshold(spark, folder, reports):
    suggestions = to_sorted_tuples(
        learning.condition_code_suggestion(spark, folder),
        "known_code",
        "suggested_code",
    )
    assert all(suggested is not None for _, suggested in suggestions)
    accuracy = fmean(
        known == suggested for known, suggested in suggestions if known is not None
    )
    assert accuracy >= 0.75 and reports() == [(pytest.approx(accuracy),)]


def test_code_suggestion_is_robust_to_case_whitespace_and_typos(spark):
    train_rows = [
        ("chronic asthma", "A"),
        ("asthma attack", "A"),
        ("chronic asthma", "A"),
        ("chronic migraine", "M"),
    ]
    expected = {
        "\tMIGRAINE ": "M",
        "migrane, chronic": "M",
        "astma attack": "A",
        "?": "A",
    }
    unlabeled_df = create_local_df(
        spark,
        [(text, None) for text in expected],
        "condition_text string, known_code string",
    )
    model = coding.CodingModel.fit(
        create_local_df(spark, train_rows, unlabeled_df.schema)
    )
    assert (
        dict(
            to_sorted_tuples(
                model.suggest(unlabeled_df), "condition_text", "suggested_code"
            )
        )
        == expected
    )
    assert set(
        to_sorted_tuples(
            coding.CodingModel.fit(unlabeled_df).suggest(unlabeled_df), "suggested_code"
        )
    ) == {(None,)}
