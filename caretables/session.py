"""Spark session configuration and tuning. None of these settings affect job results."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime settings that are safe for any existing session: they only affect how Spark executes a plan.
TUNING_CONF = {
    # Split skewed join partitions at lower thresholds, even if that requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached plans like those of any other shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Compressed JSON costs far more per byte than Spark assumes, so smaller inputs are worth splitting too.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Records decompress to about 10x their stored size, and each task should be able to sort its partition in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Tables are read as lists of directories. Listing a few hundred on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Cap the Arrow batch size: 10,000 long strings are too much to send to a Python worker at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The JVM does not JIT-compile larger methods, and flattening a wide resource approaches this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Settings for sessions created by this library.
STARTUP_CONF = {
    # Keep displayed timestamps consistent with stored values.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A daily run generates several hundred distinct classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Metrics observed during a write arrive as a listener event, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Target stored bytes per shuffle partition. Compressed records expand about 30x during a sort.
STORED_BYTES_PER_PARTITION = 4 * 2**20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Per-session state for ``shuffles_sized_for``: the original setting and each active context's partition count.
_partition_sizing_by_session: dict[SparkSession, tuple[str | None, list[int]]] = {}
_partition_sizing_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("caretables").config(
        map=STARTUP_CONF | dict(settings or {})
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the ``TUNING_CONF`` settings that are not already set on the session."""
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def shuffles_sized_for(spark: SparkSession, stored_bytes: int) -> Iterator[None]:
    """Temporarily use enough initial shuffle partitions to sort ``stored_bytes`` of stored records in memory.

    AQE coalesces the partitions of an aggregation but never splits them, and ``repartition`` would shuffle
    a hot key's rows before partial aggregation. Contexts may overlap; the last to exit restores the original setting.
    """

    def update_initial_partitions() -> None:
        if max(partition_counts, default=0) > int(
            original_value or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, max(partition_counts))
        elif original_value:
            spark.conf.set(_INITIAL_PARTITIONS_KEY, original_value)
        else:
            spark.conf.unset(_INITIAL_PARTITIONS_KEY)

    num_partitions = math.ceil(stored_bytes / STORED_BYTES_PER_PARTITION)
    with _partition_sizing_lock:
        original_value, partition_counts = _partition_sizing_by_session.setdefault(
            spark, (spark.conf.get(_INITIAL_PARTITIONS_KEY, None), [])
        )
        partition_counts.append(num_partitions)
        update_initial_partitions()
    try:
        yield
    finally:
        with _partition_sizing_lock:
            partition_counts.remove(num_partitions)
            if not partition_counts:
                del _partition_sizing_by_session[spark]
            update_initial_partitions()
