"""Helpers for streaming landed files and writing each micro-batch to a table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caretables.sources.lake import Lake
from caretables.sources.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream.

    After a restart, Spark replays the unfinished batch with the same batch id. Committing ``mark`` as a
    write's progress makes it idempotent: the replay skips tables that already committed the batch. The
    ``query_id`` is tied to the checkpoint, so batches from a new checkpoint are never mistaken for replays.
    """

    query_id: str
    number: int
    rows: DataFrame

    @property
    def mark(self) -> dict:
        """The progress marker to commit with this batch's write."""
        return {f"stream:{self.query_id}": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if the table has not committed this batch yet."""
        return all(
            table.progress.get(key, -1) < batch_id
            for key, batch_id in self.mark.items()
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Compact the table's small folders and append the rows, unless this batch is already committed."""
        if self.is_new_to(table):
            table.compact()
            table.append(df, self.mark)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a directory and its subdirectories. Each file is read once."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).load(path)


def for_each_batch(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[MicroBatch], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and checkpoints in the lake under ``name``."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            MicroBatch(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                )
                or name,
                batch_id,
                batch_df,
            )
        )

    return stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", f"{lake.root}/checkpoints/{name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
