"""Running aggregates over ordered groups of any size.

A standard window sorts each group in a single task, which works well except for hot keys. Their rows
are first range-partitioned by (key, order) into similarly sized slices. Each slice is scanned
independently, then combined with an offset aggregated from the key's other slices. Hot key and slice
counts are both bounded by the number of shuffle partitions, so the offsets can always be broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caretables.functions.names import quote_identifiers
from caretables.sources.scratch import stage_df

SLICE_COLUMN = "_slice"
IS_HOT_COLUMN = "_is_hot"

# Rows sampled per shuffle partition to detect hot keys. Results do not depend on which keys are classed as hot.
_SKEW_SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before or after each row, with mergeable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a running sum over preceding rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column | str) -> RunningAggregate:
    """Define a running sum over following rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column | str) -> RunningAggregate:
    """Define a running maximum over preceding rows. Equals ``lag`` for a struct starting with the sort columns."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Define a running minimum over preceding rows."""
    return RunningAggregate(value, F.min, F.least)


def min_after(value: Column | str) -> RunningAggregate:
    """Define a running minimum over following rows. Equals ``lead`` for a struct starting with the sort columns."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant window, partitioned by ``keys`` and sorted ascending by ``order``.

    Rows that tie on all of these columns cannot be split across slices: aggregate them first, or end
    ``order`` with a unique tiebreaker column.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""
        return self.scan_slices(self.slice(rows), **aggregates).drop(
            SLICE_COLUMN, IS_HOT_COLUMN
        )

    def slice(self, rows: DataFrame) -> DataFrame:
        """Slice hot keys once for reuse across ``scan_slices`` calls. Adds ``SLICE_COLUMN`` and ``IS_HOT_COLUMN``.

        Slice boundaries come from sampling, so the slices are materialised to give every consumer the same
        ones. Rows of other keys are not shuffled until their window is evaluated.
        """
        staged, counts = stage_df(rows)
        key_hash_sql = f"xxhash64(struct({quote_identifiers(self.keys)}))"
        hot_hashes = _find_hot_values(
            staged.selectExpr(f"{key_hash_sql} AS value"), counts["rows"]
        )
        slice_defaults = {SLICE_COLUMN: F.lit(0), IS_HOT_COLUMN: F.lit(False)}
        if not hot_hashes:
            return staged.withColumns(slice_defaults)
        is_hot = F.expr(
            f"{key_hash_sql} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        )
        range_partitioned = staged.filter(is_hot).repartitionByRange(
            *self.keys, *self.order
        )
        hot_slices, _ = stage_df(
            range_partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
        )
        return (
            staged.filter(~is_hot)
            .withColumns(slice_defaults)
            .union(hot_slices.withColumn(IS_HOT_COLUMN, F.lit(True)))
        )

    def scan_slices(
        self, sliced: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per running aggregate to the output of ``slice``, which may have been filtered.

        ``IS_HOT_COLUMN`` is a window partition key so that a later scan's filter on it is pushed below this scan.
        """
        slice_key = F.struct(*self.keys, SLICE_COLUMN)
        result_columns = {
            name: running_agg.combine(
                running_agg.aggregate(running_agg.value).over(
                    _window_spec(
                        [*self.keys, SLICE_COLUMN, IS_HOT_COLUMN],
                        self.order,
                        running_agg,
                    )
                ),
                F.col("_others")[name],
            )
            for name, running_agg in aggregates.items()
        }
        offsets = self._other_slices(sliced, aggregates).select(
            slice_key.alias("_group"), "_others"
        )
        with_offsets = sliced.withColumn("_group", slice_key).join(
            F.broadcast(offsets), "_group", "left"
        )
        return with_offsets.withColumns(result_columns).drop("_group", "_others")

    def _other_slices(
        self, sliced: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate the preceding or following slices for each slice of a hot key."""
        partial_aggregates = [
            running_agg.aggregate(running_agg.value).alias(name)
            for name, running_agg in aggregates.items()
        ]
        slice_totals = (
            sliced.filter(IS_HOT_COLUMN)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*partial_aggregates)
        )
        offset_columns = [
            running_agg.aggregate(name)
            .over(_window_spec(self.keys, [SLICE_COLUMN], running_agg))
            .alias(name)
            for name, running_agg in aggregates.items()
        ]
        return slice_totals.withColumn("_others", F.struct(*offset_columns))


def _find_hot_values(df: DataFrame, rows: int) -> list[int]:
    """Return each ``value`` estimated from a sample to have more rows than an average shuffle partition."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_fraction = min(1.0, _SKEW_SAMPLE_ROWS * shuffle_partitions / max(rows, 1))
    sample_counts = df.sample(sample_fraction, seed=0).groupBy("value").count()
    return [
        value
        for value, _ in sample_counts.filter(
            F.col("count") > sample_fraction * rows / shuffle_partitions
        ).collect()
    ]


def _window_spec(
    keys: Sequence[str], order_by: Sequence[str], running_agg: RunningAggregate
) -> WindowSpec:
    """Build the window spec. Look-ahead reverses the sort, since a shrinking frame takes quadratic time in Spark."""
    direction = F.desc if running_agg.looks_ahead else F.asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
