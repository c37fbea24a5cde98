"""As-of joins that aggregate a key's events before or after each row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.operators.ordered import RunningAggregate, SlicedWindow
from caretables.operators.stack import union_by_name


def with_running_event_aggregates(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    ties_before: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to each row, computed over the events with the same keys.

    Rows and events are unioned and sorted together, which avoids joining each row to every event for its
    key. Events at exactly a row's timestamp sort before it if ``ties_before`` is true, and after it otherwise.
    """
    payload_cols = [name for name in rows.columns if name not in keys]
    tagged_rows = rows.select(
        *keys,
        F.col(row_time_col).alias("_time"),
        F.lit(0).alias("_side"),
        F.xxhash64("*").alias("_spread"),
        F.struct(*payload_cols).alias("_row"),
    )
    tagged_events = events.withColumns(
        {
            "_time": F.col(event_time_col),
            "_side": F.lit(-1 if ties_before else 1),
            "_spread": F.xxhash64("*"),
        }
    )
    aggregated = SlicedWindow(keys, ["_time", "_side", "_spread"]).scan(
        union_by_name([tagged_rows, tagged_events]), **aggregates
    )
    return (
        aggregated.filter("_side = 0")
        .select(*keys, "_row.*", *aggregates)
        .select(*rows.columns, *aggregates)
    )
