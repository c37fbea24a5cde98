"""The run log, stored as an append-only directory of Parquet files."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from caretables.schemas import LOG_SCHEMA
from caretables.sources.files import Folder, MissingTableError
from caretables.sources.local import to_arrow_table


class EventLog:
    """An append-only event log. Each write is atomic and uniquely named, so runs can log concurrently."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def record(self, events: Iterable[Sequence]) -> None:
        """Write a few ``LOG_SCHEMA`` rows from the driver, so that even executor loss can be logged."""
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_table(events, LOG_SCHEMA), buffer)
        self._confirm(
            self._folder.publish(
                f"events/{uuid.uuid4().hex}.parquet", buffer.getvalue().to_pybytes()
            )
        )

    def append(self, events: DataFrame) -> None:
        """Append a DataFrame of events. Extra columns are allowed and read as null for all other events."""
        write_id = uuid.uuid4().hex
        events.write.parquet(f"{self.path}/drafts/{write_id}")
        self._confirm(self._folder.reveal(f"drafts/{write_id}", f"events/{write_id}"))

    def read(self) -> DataFrame:
        """Read all events, with the ``LOG_SCHEMA`` columns first."""
        if self._folder.last_name("events") is None:
            raise MissingTableError(f"no log at {self.path}")
        events = self.spark.read.parquet(
            f"{self.path}/events", mergeSchema=True, recursiveFileLookup=True
        )
        return events.select(
            *LOG_SCHEMA.names, *sorted(set(events.columns) - set(LOG_SCHEMA.names))
        )

    def _confirm(self, committed: bool) -> None:
        if not committed:
            raise OSError(f"events could not be added to {self.path}")
