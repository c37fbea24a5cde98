"""Working space on the storage that all executors share, named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caretables.sources.files import WRITE_OPTIONS, Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_df(df: DataFrame, **conditions: Column) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame as Parquet and return it with its total (``rows``) and per-condition row counts.

    Prefer this to ``checkpoint_df`` in loops. A checkpoint inherits its plan's size estimate, which every
    self-join squares, whereas files give the optimizer their actual size.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    observation = Observation()
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    df.observe(observation, F.expr("count(*) AS rows"), *count_exprs).write.options(
        **WRITE_OPTIONS
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, _get_shared_folder(spark)).temporary_subfolder(prefix)


def _get_shared_folder(spark: SparkSession) -> str:
    """Get or set the application's checkpoint directory. Only local mode may fall back to a local temp directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(
            Folder(spark, tempfile.mkdtemp(prefix="caretables-")).temporary_subfolder(
                "work"
            )
        )
    return sc.getCheckpointDir()
