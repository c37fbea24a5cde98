"""Join-based upserts that match on a key and detect changes by content hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.operators.lookup import join_dimension

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
ABSENT = "absent"


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    hash_column: str,
    all_target_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert a source with one row per key into the target, returning each row with its ``action``.

    Target rows are handled as in ``update``, and new keys are inserted. Nothing is deleted. If the target
    is a subset of a table, pass the full table's keys in ``all_target_keys`` so they are not reinserted.

    Uses a left join plus an anti join because Spark cannot split a hot key in a full outer join.
    """
    existing_keys = (
        (target if all_target_keys is None else all_target_keys).select(key).distinct()
    )
    inserted = source.join(existing_keys, key, "left_anti").withColumn(
        "action", F.lit(INSERTED)
    )
    return update(target, source, key, hash_column).unionByName(inserted)


def update(
    target: DataFrame, source: DataFrame, key: str, hash_column: str
) -> DataFrame:
    """Update target rows from the source, returning each row with its ``action``.

    A row is replaced by its source row if their hashes differ. Otherwise it is kept and marked unchanged,
    or absent if the source has no match. Rows are evaluated independently, so duplicate keys are preserved.
    """
    row_struct = F.struct(*target.columns)
    action = (
        F.when(F.col("_offer").isNull(), ABSENT)
        .when(F.col(hash_column).eqNullSafe(F.col("_offer")[hash_column]), UNCHANGED)
        .otherwise(UPDATED)
    )
    merged_row = F.when(action == UPDATED, F.col("_offer")).otherwise(row_struct)
    joined = join_dimension(
        target, source.select(key, row_struct.alias("_offer")), [key]
    )
    return joined.select(merged_row.alias("_row"), action.alias("action")).select(
        "_row.*", "action"
    )
