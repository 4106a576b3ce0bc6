"""Sharding on a consistent-hash ring with bounded loads. Uses no Python UDFs.

Each shard owns many points (virtual nodes) on a ring, and a row maps to the first point at or after
the hash of its key. If that shard is full, the row overflows clockwise to the first one with spare
capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018).

All rows between two adjacent points, an *arc*, share the same probe sequence. Overflow is therefore
computed from one count per arc, regardless of the number of rows, and each row is then assigned a
shard by its rank within its arc.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from rostermend.llm.corpus import pack, unpack
from rostermend.llm.prefix_sums import ranks

# Limits the data that is collected and broadcast, which is a few rows per ring point.
MAX_RING_POINTS = 2**18

_RING_BITS = 62


class _RankRange(NamedTuple):
    """The shard and first slot assigned to an arc's rows with ranks in ``[low, high)``."""

    arc: int
    low: int
    high: int
    shard: int
    first_slot: int


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's 0-based ``shard`` and its consecutive, 0-based ``slot`` within that shard.

    No shard holds more than ``1 + slack`` times the mean row count, rounded up. Without slack, row
    counts differ by at most one. A newly added shard takes about its fair share of the rows, and
    few other rows move; more slack and more virtual nodes reduce that movement.

    Null is treated as a regular key. Rows with the same key start at the same point and overflow
    normally, so they cannot skew the shards. Row content, including text, is used only to order
    such rows. Empty input gives empty output, and existing columns with the output names are
    overwritten.
    """
    if n_shards < 1 or slack < 0 or not 0 < n_shards * virtual_nodes <= MAX_RING_POINTS:
        raise ValueError(
            f"a ring needs 1 to {MAX_RING_POINTS} points and a slack of 0 or more"
        )
    spark = rows.sparkSession
    points, owners = zip(*ring_points(n_shards, virtual_nodes), strict=True)
    position = shiftrightunsigned(xxhash64(key), 64 - _RING_BITS)
    rows_with_arcs = _with_arcs(pack(rows, position.alias("position")), points)

    arc_sizes = dict(rows_with_arcs.groupBy("arc").count().collect())
    capacities = _shard_capacities(sum(arc_sizes.values()), n_shards, slack)
    rank_ranges = _broadcast_ring_table(
        spark,
        list(_overflow_clockwise(arc_sizes, owners, capacities)),
        "arc int, low long, high long, shard int, first_slot long",
    )
    ranked = ranks(rows_with_arcs, by=["arc"], order=["position"])
    assigned = ranked.join(rank_ranges, "arc").filter("before >= low AND before < high")
    return unpack(
        assigned, "shard", slot=col("first_slot") + col("before") - col("low")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet under ``path/shard=<n>``, with files holding ascending ranges of slots."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def ring_points(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return sorted (point, shard) pairs. A shard's points do not depend on the other shards."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest) >> (64 - _RING_BITS)

    nodes = product(range(n_shards), range(virtual_nodes))
    return sorted((hash_node(shard, node), shard) for shard, node in nodes)


def _with_arcs(rows: DataFrame, points: Sequence[int]) -> DataFrame:
    """Add the ``arc`` of each ``position``, using an equi-join on equal-width cells of the ring."""
    cell_bits = _RING_BITS - len(points).bit_length()
    bounds = zip([-1, *points], [*points, 2**_RING_BITS - 1], strict=True)
    cells = [
        (cell, lower, upper, index % len(points))
        for index, (lower, upper) in enumerate(bounds)
        for cell in range((lower + 1) >> cell_bits, (upper >> cell_bits) + 1)
    ]
    arcs = _broadcast_ring_table(
        rows.sparkSession, cells, "cell long, after long, last long, arc int"
    )
    return (
        rows.withColumn("cell", shiftright("position", cell_bits))
        .join(arcs, "cell")
        .filter((col("position") > col("after")) & (col("position") <= col("last")))
        .select(*rows.columns, "arc")
    )


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(n_rows + math.ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _overflow_clockwise(
    arc_sizes: dict[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> Iterator[_RankRange]:
    """Assign each arc's rows to its own point first, then advance overflow one point per round."""
    loads = [0] * len(capacities)
    pending, offset = dict(sorted(arc_sizes.items())), 0
    while pending:
        for arc, remaining in pending.items():
            shard = owners[(arc + offset) % len(owners)]
            if n_assigned := min(remaining, capacities[shard] - loads[shard]):
                low = arc_sizes[arc] - remaining
                yield _RankRange(arc, low, low + n_assigned, shard, loads[shard])
                loads[shard] += n_assigned
                pending[arc] -= n_assigned
        pending, offset = {
            arc: remaining for arc, remaining in pending.items() if remaining
        }, offset + 1


def _broadcast_ring_table(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Build a broadcast table of ring metadata, passed to the JVM as a single JSON literal."""
    schema = StructType.fromDDL(ddl)
    records = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    table = spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records), ArrayType(schema)))
    )
    return broadcast(table)
