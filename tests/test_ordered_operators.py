"""Tests for ordered-group operators against brute-force results, using a hot key that spans most partitions."""

import math
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from caretables.operators import ordered
from caretables.operators.asof import with_running_event_aggregates
from caretables.operators.intervals import (
    find_best_covering_interval,
    sessionize_intervals,
)
from caretables.operators.newest import keep_latest, keep_latest_with_count
from caretables.operators.quantiles import exact_percentiles
from caretables.sources.local import create_local_df
from tests.comparing import sort_rows, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


def random_key(rng: Random) -> str | None:
    return rng.choice(["hot", "hot", "hot", "hot", "a", "z", "", None])


def random_timestamp(rng: Random) -> datetime:
    """Return a random timestamp before or after the epoch, with offsets ranging from microseconds to years."""
    unit = rng.choice(
        [timedelta(microseconds=1), timedelta(hours=1), timedelta(days=40)]
    )
    return datetime(1970, 1, 1) + unit * rng.randint(-30, 30)


def test_keep_latest_deduplicates_by_key_with_nulls_last(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, 1),
        ("a", 1, 2),
        ("a", 1, 2),
        ("b", None, None),
        (None, 3, 3),
    ]
    df = create_local_df(spark, rows, "key string, first int, second int")
    assert to_sorted_tuples(keep_latest(df, ["key"], ["first", "second"])) == [
        (None, 3, 3),
        ("a", 1, 2),
        ("b", None, None),
    ]
    counted_df = keep_latest_with_count(df, ["key"], ["first", "second"], "copies")
    assert to_sorted_tuples(counted_df) == [
        (None, 3, 3, 1),
        ("a", 1, 2, 4),
        ("b", None, None, 1),
    ]


def test_running_aggregates_span_hot_key_slices(spark):
    rng = Random(1)
    rows = [
        (random_key(rng), position, rng.choice([None, *range(50)]))
        for position in rng.sample(range(400), 400)
    ]
    window = ordered.SlicedWindow(["key"], ["place"])
    sliced_df = window.slice(
        create_local_df(spark, rows, "key string, place int, value int")
    )
    agg_funcs = (
        ordered.sum_before,
        ordered.sum_after,
        ordered.max_before,
        ordered.min_before,
        ordered.min_after,
    )
    result_df = window.scan_slices(
        sliced_df, **{agg_func.__name__: agg_func("value") for agg_func in agg_funcs}
    )

    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, pos, v in rows if k == key and pos < position and v is not None
        ]
        following = [
            v for k, pos, v in rows if k == key and pos > position and v is not None
        ]
        extremes = (
            max(preceding, default=None),
            min(preceding, default=None),
            min(following, default=None),
        )
        expected.append(
            (key, position, value, sum(preceding), sum(following), *extremes)
        )
    assert to_sorted_tuples(
        result_df.drop(ordered.SLICE_COLUMN, ordered.IS_HOT_COLUMN)
    ) == sort_rows(expected)
    assert (
        max(Counter(to_sorted_tuples(sliced_df, "key", ordered.SLICE_COLUMN)).values())
        < len(rows) / 5
    )


def test_only_hot_key_is_sliced_when_detected_by_sampling(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 1000) AS key", "id AS place"
    )
    slice_counts_df = (
        ordered.SlicedWindow(["key"], ["place"])
        .slice(df)
        .groupBy("key", ordered.SLICE_COLUMN, ordered.IS_HOT_COLUMN)
        .count()
    )
    assert set(
        to_sorted_tuples(slice_counts_df.filter(ordered.IS_HOT_COLUMN), "key")
    ) == {(None,)}
    sizes = [size for (size,) in to_sorted_tuples(slice_counts_df, "count")]
    assert sum(sizes) == 60_000 and max(sizes) < 5000


@pytest.mark.parametrize("ties_before", [True, False])
def test_asof_aggregates_cover_preceding_and_following_events(spark, ties_before):
    rng = Random(2)
    rows, events = (
        [(random_key(rng), rng.randrange(25)) for _ in range(150)] for _ in range(2)
    )
    result_df = with_running_event_aggregates(
        create_local_df(spark, rows, "key string, asked int"),
        create_local_df(spark, events, "key string, happened int"),
        ["key"],
        "asked",
        "happened",
        ties_before,
        earlier=ordered.sum_before("happened"),
        next=ordered.min_after("happened"),
    )
    expected = []
    for key, as_of in rows:
        event_times, cutoff = [ts for k, ts in events if k == key], as_of + ties_before
        following = [ts for ts in event_times if ts >= cutoff]
        expected.append(
            (
                key,
                as_of,
                sum(event_times) - sum(following),
                min(following, default=None),
            )
        )
    assert to_sorted_tuples(result_df) == sort_rows(expected)


def test_percentiles_are_exact(spark):
    rng = Random(3)
    rows = [(random_key(rng), rng.randrange(-40, 40)) for _ in range(500)] + [
        ("alone", 1)
    ]
    histogram_df = (
        create_local_df(spark, rows, "key string, value int")
        .groupBy("key", "value")
        .count()
    )
    percentiles = {"low": 25, "middle": 50, "high": 95}
    groups = {key: sorted(value for k, value in rows if k == key) for key, _ in rows}
    expected = [
        (
            key,
            *[
                group[math.ceil(len(group) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for key, group in groups.items()
    ]
    assert to_sorted_tuples(
        exact_percentiles(histogram_df, ["key"], "value", percentiles)
    ) == sort_rows(expected)


def test_sessions_span_slices_and_nested_intervals(spark):
    rng, max_gap = Random(4), timedelta(hours=2)
    starts = [
        (random_key(rng), datetime(2024, 1, 1) + timedelta(hours=rng.randrange(900)))
        for _ in range(300)
    ]
    intervals = [
        (key, start, start + timedelta(hours=rng.choice([0, 0, 1, 2, 30])))
        for key, start in starts
    ]
    df = create_local_df(spark, intervals, "key string, start timestamp, end timestamp")

    expected = []
    max_end_by_key = {}
    session_counts = Counter()
    for key, start, end in sort_rows(intervals):
        session_counts[key] += (
            key not in max_end_by_key or start - max_end_by_key[key] > max_gap
        )
        max_end_by_key[key] = max(end, max_end_by_key.get(key, end))
        expected.append((key, start, end, session_counts[key]))
    assert (
        to_sorted_tuples(
            sessionize_intervals(df, ["key"], "start", "end", max_gap, "number")
        )
        == expected
    )


def test_each_point_matches_best_covering_interval(spark):
    rng = Random(5)
    points = list(
        {(random_key(rng), random_timestamp(rng)) for _ in range(400)}
        | {("alone", datetime(2024, 1, 1))}
    )
    intervals = [
        (random_key(rng), random_timestamp(rng), random_timestamp(rng), rank)
        for rank in range(150)
    ]
    intervals += [(key, ts, ts, -1) for key, ts in sort_rows(points)[::40]]
    matched_df = find_best_covering_interval(
        create_local_df(spark, points, "key string, at timestamp"),
        create_local_df(
            spark, intervals, "key string, start timestamp, end timestamp, rank int"
        ),
        "key",
        "at",
        "start",
        "end",
        F.col("rank"),
    )

    def find_best_rank(key: str | None, ts: datetime) -> int | None:
        return min(
            (
                rank
                for k, start, end, rank in intervals
                if k == key and start <= ts <= end
            ),
            default=None,
        )

    assert to_sorted_tuples(matched_df) == sort_rows(
        (key, ts, find_best_rank(key, ts)) for key, ts in points
    )
