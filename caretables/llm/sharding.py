"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a ring, and a row maps to the first node clockwise from the hash
of its key. If that shard is full, the row overflows clockwise to the next one with capacity. All rows
in the arc between two nodes share a probe sequence, so allocations are computed from one count per arc,
and each row then needs only its rank within its arc. Rows are processed by built-in functions only.
"""

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.llm.frames import create_integer_table
from caretables.operators.ordered import SlicedWindow, sum_before
from caretables.sources.scratch import stage_df

_RING_BITS = 48
_SECTOR_BITS = 12


@dataclass(frozen=True)
class HashRing:
    """Consistent hash ring with ``virtual_nodes`` points per shard. A shard's points are independent of other shards."""

    shards: int
    virtual_nodes: int = 128

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1:
            raise ValueError("a ring needs at least one shard and one virtual node")

    @cached_property
    def nodes(self) -> list[tuple[int, int, int]]:
        """All virtual nodes as (point, shard, replica), in clockwise order. Arc ``i`` ends at node ``i``."""

        def hash_node(shard: int, replica: int) -> int:
            node_key = f"{shard}/{replica}".encode()
            return int.from_bytes(
                hashlib.blake2b(node_key, digest_size=_RING_BITS // 8).digest(), "big"
            )

        node_ids = [
            (shard, replica)
            for shard in range(self.shards)
            for replica in range(self.virtual_nodes)
        ]
        return sorted((hash_node(*node_id), *node_id) for node_id in node_ids)

    def arcs(self) -> list[tuple[int, int, int]]:
        """Return (arc, lowest point, highest point) for each arc. The first arc wraps around, so it appears twice."""
        ends = [*(point for point, _, _ in self.nodes), (1 << _RING_BITS) - 1]
        return [
            (arc % len(self.nodes), low + 1, high)
            for arc, (low, high) in enumerate(zip([-1, *ends], ends))
        ]

    def place(
        self, arc_counts: Mapping[int, int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Allocate each arc's rows to shards, yielding (arc, first rank, row count, shard, first slot) per allocation.

        Every arc makes its first probe before any makes its second, so overflow never displaces a row from its
        primary shard. Shard capacity is the mean load rounded down, except that the first shards
        to fill up each take one extra row until the remainder is used up.
        """
        base_capacity, remainder = divmod(sum(arc_counts.values()), self.shards)
        loads = [0] * self.shards
        unassigned = {
            arc: arc_counts[arc]
            for arc in sorted(arc_counts, key=lambda arc: self.nodes[arc][::-1])
        }
        for probe in range(len(self.nodes)):
            for arc, num_rows in unassigned.items():
                shard = self.nodes[(arc + probe) % len(self.nodes)][1]
                num_assigned = min(
                    num_rows, base_capacity + (remainder > 0) - loads[shard]
                )
                if num_assigned > 0:
                    yield arc, arc_counts[arc] - num_rows, num_assigned, shard, loads[
                        shard
                    ]
                    loads[shard] += num_assigned
                    unassigned[arc] -= num_assigned
                    remainder -= loads[shard] > base_capacity
            unassigned = {
                arc: num_rows for arc, num_rows in unassigned.items() if num_rows
            }


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` in it. Shard sizes differ by at most one row.

    Assignment is deterministic for the same input rows. Null keys are treated like any other key. Rows with the
    same key, including duplicates, are adjacent on the ring and overflow like any others. Existing ``shard``
    and ``slot`` columns are replaced; empty input produces empty output.

    Both broadcast tables and the collected counts are bounded by the size of the ring.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    point = F.shiftrightunsigned(F.xxhash64(key), 64 - _RING_BITS)
    hashed_df = df.select(F.struct("*").alias("row"), point.alias("point"))

    min_sector, max_sector, sector = (
        F.shiftright(col_name, _RING_BITS - _SECTOR_BITS)
        for col_name in ("low", "high", "point")
    )
    arcs_df = create_integer_table(spark, ring.arcs(), ["arc", "low", "high"])
    sectors_df = arcs_df.withColumn(
        "sector", F.explode(F.sequence(min_sector, max_sector))
    )
    with_arc_df = hashed_df.join(
        F.broadcast(sectors_df),
        (sector == F.col("sector")) & F.expr("point BETWEEN low AND high"),
    )
    staged_df, _ = stage_df(
        with_arc_df.select(
            "row", "arc", "point", F.xxhash64(F.to_json("row")).alias("content")
        )
    )

    allocations = ring.place(dict(staged_df.groupBy("arc").count().collect()))
    allocations_df = create_integer_table(
        spark, allocations, ["arc", "first_rank", "rows", "shard", "first_slot"]
    )
    indexed_df = staged_df.withColumn("copy", F.col("_metadata.row_index"))
    ranked_df = SlicedWindow(["arc"], ["point", "content", "copy"]).scan(
        indexed_df, rank=sum_before(F.lit(1))
    )
    assigned_df = ranked_df.join(F.broadcast(allocations_df), "arc").filter(
        "rank >= first_rank AND rank < first_rank + rows"
    )
    return assigned_df.selectExpr(
        "row.*", "int(shard) AS shard", "first_slot + rank - first_rank AS slot"
    )


def write_shards(df: DataFrame, ring: HashRing, path: str, key: str = "doc_id") -> None:
    """Write the rows as Parquet to new partition directories ``path/shard=N``, with files ordered by slot."""
    assign_shards(df, ring, key).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
