"""Near-duplicate search over 64-bit fingerprints using vantage-point trees (Yianilos 1993).

Each node splits fingerprints by their Hamming distance to its vantage point. By the triangle inequality, the
distances of two fingerprints within the search radius ``reach`` of each other differ by at most ``reach``, so a
search prunes every branch whose boundary is further away. The top levels of a tree partition the fingerprints
into shards, and a fingerprint near a boundary is also replicated to the adjacent shard as a query. The lower
levels are built inside each shard's task.

Distances between unrelated fingerprints concentrate around 32, so on all 64 bits a search radius of 4 crosses
most boundaries. Several trees are therefore used, each measuring distance on a disjoint subset of the bits: two
fingerprints within distance 4 are within distance 1 on at least one of three subsets, and that tree finds them.
Every candidate pair is verified on all 64 bits, so the result is exact for any number of trees.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.llm.components import UnionFind, build_star_edges

TREES = 3
SHARD_SIZE = 2**16
SAMPLE_PER_SHARD = 32
MIN_DEPTH, MAX_DEPTH = 2, 16
LEAF_COMPARISONS = 2**16
ALL_BITS = np.uint64(2**64 - 1)
ROUTE_SCHEMA = "shard int, turn int, resident boolean, node bigint"


class HammingMetric(NamedTuple):
    """Hamming distance restricted to the bits of ``mask``, with search radius ``reach``."""

    mask: np.uint64
    reach: int


class VantageSplit(NamedTuple):
    """A tree node, or several as arrays. The inner branch contains the points within ``radius`` of ``vantage``."""

    vantage: np.uint64
    radius: int
    mask: np.uint64
    reach: int

    def beyond(self, points: np.ndarray) -> np.ndarray:
        """Return each point's signed distance to the split boundary; zero or negative in the inner branch."""
        return (
            np.bitwise_count((points ^ self.vantage) & self.mask).astype(np.int8)
            - self.radius
        )


class ShardTree:
    """The top ``depth`` levels of a tree, built from a sample. The sample only affects shard balance."""

    def __init__(
        self, sample: np.ndarray, depth: int, metric: HammingMetric, max_distance: int
    ):
        splits, level = [], [sample]
        for _ in range(depth):
            level_splits = [
                _choose_split(points, metric, max_distance) for points in level
            ]
            outer_masks = [
                split.beyond(points) > 0 for split, points in zip(level_splits, level)
            ]
            level = [
                points[mask]
                for points, outer in zip(level, outer_masks)
                for mask in (~outer, outer)
            ]
            splits += level_splits
        self._depth = depth
        self._splits = [np.array(field) for field in zip(*splits)]
        # Salt the replicated queries into buckets of roughly one shard's size to keep task size bounded.
        self.turns = max(1, len(self.route(sample)[0]) // max(len(sample), 1))

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point once per target shard, with the shard ID and whether it is the point's home shard.

        A pair only needs to be found in one direction, so no point is sent to a shard preceding its home shard.
        """
        nodes, is_resident = np.zeros(len(points), np.int32), np.ones(len(points), bool)
        for _ in range(self._depth):
            split = VantageSplit(*(field[nodes] for field in self._splits))
            margin = split.beyond(points)
            inner = margin <= np.where(is_resident, 0, split.reach)
            outer = margin > -split.reach
            points = np.concatenate([points[inner], points[outer]])
            nodes = np.concatenate([2 * nodes[inner] + 1, 2 * nodes[outer] + 2])
            is_resident = np.concatenate(
                [is_resident[inner], (is_resident & (margin > 0))[outer]]
            )
        return points, nodes - (2**self._depth - 1), is_resident


def find_neighbor_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    trees: int = TREES,
    shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges that connect the distinct ``node`` values exactly as all pairs within ``max_distance`` bits do.

    Each task returns a spanning forest of the pairs it finds, so a cluster of near-duplicates costs one edge per
    member. ``fingerprints`` is scanned three times, and ``SAMPLE_PER_SHARD`` rows per shard are collected to the
    driver.
    """
    depth = min(
        max(math.ceil(math.log2(fingerprints.count() / shard_size or 1)), MIN_DEPTH),
        MAX_DEPTH,
    )
    sample_table = (
        fingerprints.orderBy(F.xxhash64("node"))
        .limit(SAMPLE_PER_SHARD << depth)
        .toArrow()
    )
    sample = sample_table["node"].to_numpy().view(np.uint64)
    metrics = build_tree_metrics(max_distance, trees)
    shard_trees = [ShardTree(sample, depth, metric, max_distance) for metric in metrics]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_id, tree in enumerate(shard_trees):
                points, shards, is_resident = tree.route(
                    batch["node"].to_numpy().view(np.uint64)
                )
                columns = {
                    "shard": shards + (tree_id << depth),
                    "resident": is_resident,
                    "node": points.view(np.int64),
                }
                salts = points % tree.turns
                for salt in range(tree.turns):
                    bucket = pa.record_batch(columns).filter(
                        is_resident | (salts == salt)
                    )
                    yield bucket.add_column(
                        1, "turn", pa.repeat(pa.scalar(salt, pa.int32()), len(bucket))
                    )

    def search_shard(key: tuple, table: pa.Table) -> pa.Table:
        shard, salt = (part.as_py() for part in key)
        table = table.sort_by([("resident", "descending"), ("node", "ascending")])
        nodes = table["node"].combine_chunks()
        n_resident = int(table["resident"].to_numpy().sum())
        points = nodes.to_numpy().view(np.uint64)
        query_offset = n_resident if salt else 0
        union_find = UnionFind(len(nodes))
        metric = metrics[shard >> depth]
        for query_ids, point_ids in close_pairs(
            points[query_offset:], points[:n_resident], metric, max_distance
        ):
            union_find.link(query_ids + query_offset, point_ids)
        return build_star_edges(nodes, union_find.roots())

    routed = fingerprints.select("node").mapInArrow(route_to_shards, ROUTE_SCHEMA)
    return routed.groupBy("shard", "turn").applyInArrow(
        search_shard, "node bigint, root bigint"
    )


def build_tree_metrics(max_distance: int, trees: int) -> list[HammingMetric]:
    """Build one metric per tree, so that any pair within ``max_distance`` is within ``reach`` in at least one."""
    masks = (
        sum(1 << bit for bit in range(tree_id, 64, trees)) for tree_id in range(trees)
    )
    return [
        HammingMetric(np.uint64(mask), min(max_distance, 64) // trees) for mask in masks
    ]


def close_pairs(
    queries: np.ndarray, points: np.ndarray, metric: HammingMetric, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of query-point pairs within ``max_distance``, one leaf at a time. Runs on executors.

    ``points`` must be distinct. No pair within the metric's search radius is missed. All queries traverse the
    tree together as it is built.
    """
    stack = [(np.arange(len(queries)), np.arange(len(points)))]
    while stack:
        query_ids, members = stack.pop()
        if len(members) == 1 or len(query_ids) * len(members) <= LEAF_COMPARISONS:
            matches = np.flatnonzero(
                np.bitwise_count(queries[query_ids, None] ^ points[members])
                <= max_distance
            )
            if len(matches):
                yield query_ids[matches // len(members)], members[
                    matches % len(members)
                ]
            continue
        split = _choose_split(points[members], metric, max_distance)
        margin = split.beyond(queries[query_ids])
        outer = split.beyond(points[members]) > 0
        stack += [
            (query_ids[margin <= split.reach], members[~outer]),
            (query_ids[margin > -split.reach], members[outer]),
        ]


def _choose_split(
    points: np.ndarray, metric: HammingMetric, max_distance: int
) -> VantageSplit:
    """Choose the most balanced split around one point, falling back to all bits if the masked split is too skewed."""
    vantage = points[len(points) // 2] if len(points) else ALL_BITS
    for mask, reach in (metric, HammingMetric(ALL_BITS, min(max_distance, 64))):
        inner_sizes = np.cumsum(
            np.bincount(np.bitwise_count((points ^ vantage) & mask), minlength=1)
        )
        min_branch_sizes = np.minimum(inner_sizes, len(points) - inner_sizes)
        if 8 * min_branch_sizes.max() >= len(points):
            break
    return VantageSplit(vantage, int(min_branch_sizes.argmax()), mask, reach)
