"""Merge-on-read tables with one row per key, for streaming upserts without a rewrite in every batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.operators.newest import keep_latest
from caretables.operators.stack import union_by_name
from caretables.sources.table import Table
from caretables.streaming.runner import MicroBatch

# Appended rows are compacted into the base version once they exceed this fraction of the table's bytes.
COMPACTION_THRESHOLD = 0.2


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table: batches append, and reads return the latest row per key by ``order``, then by batch.

    Compaction runs only once appends exceed a fixed fraction of the table, so the amortized cost of
    a batch is proportional to its own size, regardless of the table size.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolved().drop("revision", "withdrawn")

    def put(
        self,
        batch: MicroBatch,
        upserts_df: DataFrame,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert rows and delete the keys in ``withdrawn``, unless the batch is already committed. Keys must be unique across both."""
        if not batch.is_new_to(self.table):
            return
        appended_bytes = sum(
            part.size
            for part in self.table.parts()
            if part.version > self._settled_version
        )
        if appended_bytes > COMPACTION_THRESHOLD * self.table.size:
            progress = self.table.progress | {"settled": self.table.version + 1}
            self.table.overwrite(self.table.clustered(self._resolved()), progress)
        changes_df = upserts_df.withColumn("withdrawn", F.lit(False))
        if withdrawn is not None:
            changes_df = union_by_name(
                [changes_df, withdrawn.withColumn("withdrawn", F.lit(True))]
            )
        batch.append(
            self.table,
            self.table.clustered(
                changes_df.withColumn("revision", F.lit(self.table.version))
            ),
        )

    @property
    def _settled_version(self) -> int:
        return self.table.progress.get("settled", 1)

    def _resolved(self) -> DataFrame:
        """Merge appended changes with the base version. Only changed keys are sorted; other rows pass through."""
        base_df = self.table.read(versions=[self._settled_version])
        if self.table.version == self._settled_version:
            return base_df
        changes_df = self.table.read(
            versions=range(self._settled_version + 1, self.table.version + 1)
        )
        changed_keys_df = changes_df.select(*self.keys)
        join_keys = list(self.keys)
        candidates_df = changes_df.unionByName(
            base_df.join(changed_keys_df, join_keys, "left_semi")
        )
        latest_df = keep_latest(
            candidates_df, join_keys, [*self.order, "revision"]
        ).filter("NOT withdrawn")
        return latest_df.unionByName(
            base_df.join(changed_keys_df, join_keys, "left_anti")
        )
