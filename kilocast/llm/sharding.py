"""Assign rows to shards by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Each shard has many virtual nodes on a hash ring. A key is assigned to the first node clockwise whose shard has
spare capacity. All keys between two adjacent nodes follow the same probe sequence, so allocation runs on their
counts, and the rows themselves are shuffled only once, to number them. Everything runs as Spark expressions.
"""

import hashlib
import math
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.llm.frames import long_array, unique_column_name, with_struct_fields
from kilocast.session import materialize

VIRTUAL_NODES = 128
# A second hash groups keys into priority waves, so mostly the same keys overflow full shards on every ring.
WAVES = 2**4
# A cell (one wave of one arc) that exceeds both this fraction of all rows and this count is salted for ranking.
PART_SHARE, MIN_PART_ROWS = 1 / 16_384, 64
MAX_BROADCAST_CELLS = 1_000_000


class HashRing:
    """A hash ring of virtual nodes in clockwise order. Each shard's nodes are independent of the other shards."""

    def __init__(self, num_shards: int, virtual_nodes: int = VIRTUAL_NODES):
        if num_shards < 1 or virtual_nodes < 1:
            raise ValueError(
                "A ring needs at least one shard, with at least one virtual node"
            )
        nodes = sorted(
            (_hash_virtual_node(shard, node), shard)
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        self.points, self.shards = zip(*nodes)

    def arc(self, point: Column) -> Column:
        """Return the index of the first node at or after ``point``, using binary search."""
        steps = [2**power for power in reversed(range(len(self.points).bit_length()))]
        points = long_array(
            [*self.points, *[2**63 - 1] * (2 * steps[0] - len(self.points))]
        )

        def advance(index: Column, step: Column) -> Column:
            return F.when(points[index + step - 1] < point, index + step).otherwise(
                index
            )

        return F.coalesce(
            F.aggregate(F.lit(steps), F.lit(0), advance) % len(self.points), F.lit(0)
        )

    def first_open(self, arc: Column, open_shards: Collection[int]) -> Column:
        """Return the first shard in ``open_shards`` found clockwise from ``arc``."""
        successors, next_shard = [], None
        for shard in reversed(self.shards * 2):
            next_shard = shard if shard in open_shards else next_shard
            successors.append(next_shard)
        return long_array(successors[::-1][: len(self.shards)])[arc].cast("int")


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key_column: str = "text",
    id_column: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Total capacity is ``1 + slack`` times the row count, split evenly across shards, so with no slack shard sizes
    differ by at most one. More slack means fewer rows move when a shard is added.

    Rows with equal keys, including nulls, are adjacent in one shard unless it reaches capacity, in which case the
    rest overflow clockwise. Ties are broken by id. Duplicate rows each get their own slot. ``df`` is read twice.
    """
    if slack < 0:
        raise ValueError("slack cannot be negative")
    ring = HashRing(num_shards, virtual_nodes)
    keyed = df.select(
        F.struct("*"), F.xxhash64(key_column), F.xxhash64(id_column)
    ).toDF("own", "point", "tie")
    wave = F.xxhash64("point").bitwiseAND(WAVES - 1).cast("int")
    keyed = keyed.withColumn("cell", wave * len(ring.points) + ring.arc(F.col("point")))

    cell_keys = materialize(keyed.select("cell", "tie"))
    cell_counts = materialize(
        cell_keys.groupBy("cell").agg(F.count("*").alias("waiting"))
    )
    total_rows = cell_counts.agg(F.sum("waiting")).first()[0] or 0
    base_capacity, remainder = divmod(
        max(math.ceil(total_rows * (1 + slack)), 1), num_shards
    )
    shard_ranges = _allocate_shard_ranges(
        ring,
        cell_counts,
        {shard: base_capacity + (shard < remainder) for shard in range(num_shards)},
    )
    if WAVES * len(ring.points) <= MAX_BROADCAST_CELLS:
        shard_ranges = F.broadcast(shard_ranges)

    ranked = _with_cell_ranks(
        keyed,
        cell_keys,
        cell_counts,
        max(math.ceil(total_rows * PART_SHARE), MIN_PART_ROWS),
    )
    assigned = ranked.join(shard_ranges, "cell").filter(
        "rank >= first_rank AND rank < first_rank + taken"
    )
    assignment = F.struct(
        "shard", F.expr("first_slot + rank - first_rank").alias("slot")
    )
    struct_column = unique_column_name(df, "place")
    return with_struct_fields(
        assigned.select("own.*", assignment.alias(struct_column)), F.col(struct_column)
    ).drop(struct_column)


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading files in name order gives slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _hash_virtual_node(shard: int, node: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
    )


def _allocate_shard_ranges(
    ring: HashRing, cell_counts: DataFrame, capacity: dict[int, int]
) -> DataFrame:
    """Map ranges of each cell's ranks to a shard and first slot, with at most one range per cell plus one per shard.

    In each pass, all pending keys probe the next shard with spare capacity, which accepts them in cell order. Keys
    overflow only when a shard fills up, so there are at most as many passes as shards.
    """
    pending, ranges, load = (
        cell_counts.withColumn("first_rank", F.lit(0).cast("long")),
        [],
        dict.fromkeys(capacity, 0),
    )
    while True:
        open_shards = {shard for shard in capacity if load[shard] < capacity[shard]}
        preceding_rows = F.sum("waiting").over(
            Window.partitionBy("shard").orderBy("cell")
        ) - F.col("waiting")
        free_slots = long_array(capacity.values())[F.col("shard")] - F.col("first_slot")
        allocations = materialize(
            pending.withColumn(
                "shard", ring.first_open(F.col("cell") % len(ring.points), open_shards)
            )
            .withColumn(
                "first_slot", long_array(load.values())[F.col("shard")] + preceding_rows
            )
            .withColumn("taken", F.greatest(F.least("waiting", free_slots), F.lit(0)))
        )
        ranges.append(allocations.filter("taken > 0").drop("waiting"))
        shard_totals = (
            allocations.groupBy("shard").agg(F.sum("taken"), F.sum("waiting")).collect()
        )
        load |= {shard: load[shard] + allocated for shard, allocated, _ in shard_totals}
        if all(allocated == requested for _, allocated, requested in shard_totals):
            return reduce(DataFrame.union, ranges)
        overflow = allocations.filter("taken < waiting")
        pending = overflow.selectExpr(
            "cell", "waiting - taken AS waiting", "first_rank + taken AS first_rank"
        )


def _with_cell_ranks(
    keyed: DataFrame, cell_keys: DataFrame, cell_counts: DataFrame, rows_per_part: int
) -> DataFrame:
    """Add a zero-based rank within each cell. Skewed cells are salted into at most ``2 / PART_SHARE`` parts in total."""
    skewed_cells = cell_counts.select(
        "cell", F.ceil(F.col("waiting") / rows_per_part).alias("parts")
    ).filter("parts > 1")

    def with_salt(df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(skewed_cells), "cell", how).withColumn(
            "part", F.expr("pmod(tie, nvl(parts, 1))")
        )

    preceding_rows = F.sum("count").over(
        Window.partitionBy("cell").orderBy("part")
    ) - F.col("count")
    offsets = (
        with_salt(cell_keys, "inner")
        .groupBy("cell", "part")
        .count()
        .select("cell", "part", preceding_rows.alias("offset"))
    )
    rank_in_part = (
        F.row_number().over(Window.partitionBy("cell", "part").orderBy("point", "tie"))
        - 1
    )
    salted = with_salt(keyed, "left").join(
        F.broadcast(offsets), ["cell", "part"], "left"
    )
    return salted.withColumn("rank", F.coalesce("offset", F.lit(0)) + rank_in_part)
