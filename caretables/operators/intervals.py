"""Time interval operators that avoid self-joining a key's intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.operators.asof import with_running_event_aggregates
from caretables.operators.lookup import join_dimension
from caretables.operators.ordered import (
    SlicedWindow,
    max_before,
    min_before,
    sum_before,
)

# Offset added to epoch microseconds so that pre-epoch timestamps are also positive.
_TICK_ORIGIN = 1 << 60


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: timedelta,
    session_column: str,
) -> DataFrame:
    """Group intervals that overlap or are at most ``max_gap`` apart into sessions, numbered from 1 per key.

    If a key has many intervals with the same start and end, aggregate them into one first.
    """
    window = SlicedWindow(keys, [start, end])
    with_max_end = window.scan_slices(window.slice(intervals), _reach=max_before(end))
    gap_micros = F.unix_micros(start) - F.unix_micros("_reach")
    with_start_flag = with_max_end.withColumn(
        "_opens",
        F.when(gap_micros <= max_gap // timedelta(microseconds=1), 0).otherwise(1),
    )
    with_session_count = SlicedWindow(keys, [start, end, "_later"]).scan_slices(
        with_start_flag.withColumn("_later", 1 - F.col("_opens")),
        _opened=sum_before("_opens"),
    )
    return with_session_count.select(
        *intervals.columns, (F.col("_opened") + F.col("_opens")).alias(session_column)
    )


def find_best_covering_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time: str,
    start: str,
    end: str,
    priority: Column,
) -> DataFrame:
    """Add ``best`` to distinct points: the minimum ``priority`` among the key's intervals containing the point.

    Bounds are inclusive. This is an interval tree represented as sorted groups. At the power-of-two
    scale given by the highest bit in which its endpoints differ, an interval covers a suffix of one cell
    and a prefix of the next. Intervals within a cell are therefore nested, and a running minimum towards
    the shared boundary gives the result for every point. A point probes one cell per scale used by its key.
    """
    scale = F.length(F.bin(_to_ticks(start).bitwiseXOR(_to_ticks(end)))) - 1
    with_scale = intervals.filter(F.col(start) <= F.col(end)).withColumn(
        "_scale", scale
    )
    endpoints = with_scale.select(
        key,
        "_scale",
        priority.alias("_preference"),
        F.explode(F.array(start, end)).alias("_end"),
    )

    spans = with_scale.groupBy(key, "_scale").agg(
        F.min(start).alias("first"), F.max(end).alias("last")
    )
    spans_by_key = spans.groupBy(key).agg(
        F.collect_list(F.struct("_scale", "first", "last")).alias("_spans")
    )
    covering_spans = F.filter(
        "_spans", lambda span: F.col(time).between(span["first"], span["last"])
    )
    probes = join_dimension(points, spans_by_key, [key]).select(
        *points.columns,
        F.posexplode_outer(covering_spans["_scale"]).alias("_visit", "_scale")
    )

    cell_keys = [key, "_scale", "_cell"]
    probes = _assign_cells(probes, time)
    endpoints = _assign_cells(endpoints, "_end").drop("_end")
    probe_results = with_running_event_aggregates(
        probes,
        endpoints,
        cell_keys,
        "_position",
        "_position",
        best=min_before("_preference"),
    )
    matched_or_first_probes = probe_results.filter(
        "best IS NOT NULL OR coalesce(_visit, 0) = 0"
    )
    return matched_or_first_probes.groupBy(*points.columns).agg(
        F.min("best").alias("best")
    )


def _to_ticks(timestamp_column: str) -> Column:
    return F.unix_micros(timestamp_column) + _TICK_ORIGIN


def _assign_cells(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add each row's cell and sort position: ascending in even cells (starts), descending in odd cells (ends)."""
    with_cell = df.withColumn("_position", _to_ticks(timestamp_column)).withColumn(
        "_cell", F.expr("shiftright(_position, _scale)")
    )
    return with_cell.withColumn(
        "_position", F.expr("IF(bit_get(_cell, 0) = 0, _position, -_position)")
    )
