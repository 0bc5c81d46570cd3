"""Near-duplicate detection by exact cosine similarity, using tiled comparisons along the principal components.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates their energy in the
leading dimensions, so each tile accumulates dot products over those first. By Cauchy-Schwarz, the remaining
dimensions contribute at most the product of the two residual norms, so a pair is pruned once that upper bound falls
below the threshold. Vectors are split into blocks along the first axis, and block pairs too far apart are skipped.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilocast.llm.components import UnionFind, with_component_ids
from kilocast.llm.frames import content_hash, with_global_rank
from kilocast.session import materialize, task_count

COSINE_THRESHOLD = 0.93
BLOCK_ROWS = 2048
SUBTILE_ROWS = 256
PRUNING_STEPS = 4
# Below this fraction of remaining candidate pairs, per-pair dot products are cheaper than a matrix multiplication.
SPARSE_FRACTION = 0.02
# Well above the rotation's rounding error. Pairs this close to the threshold are rechecked on the unrotated vectors.
ROUNDING_TOLERANCE = 1e-9


class RotatedVectors:
    """Task-local vectors, their unit vectors rotated onto ``axes``, and the residual norms after each pruning step."""

    def __init__(self, vectors: pa.Array, axes: np.ndarray):
        self.given = _to_scaled_matrix(vectors)
        normalized = _normalize_rows(self.given)
        self.units = (
            normalized @ axes if normalized.shape[1] == len(axes) else normalized
        )
        self.steps = list(
            pairwise(
                np.unique(
                    np.linspace(0, normalized.shape[1], PRUNING_STEPS + 1, dtype=int)
                )
            )
        )
        self.remaining = np.array(
            [np.linalg.norm(self.units[:, end:], axis=1) for _, end in self.steps]
        )

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs (i, j) from ``left`` and ``right`` with i < j and cosine similarity >= ``threshold``."""
        steps = zip(self.steps, self.remaining)
        dots = np.zeros((len(left), len(right)))
        is_candidate = left[:, None] < right
        for (start, end), residuals in steps:
            dots += self.units[left, start:end] @ self.units[right, start:end].T
            is_candidate &= (
                dots + np.outer(residuals[left], residuals[right])
                >= threshold - ROUNDING_TOLERANCE
            )
            if np.count_nonzero(is_candidate) <= SPARSE_FRACTION * is_candidate.size:
                break
        rows, columns = np.nonzero(is_candidate)
        left = left[rows]
        right = right[columns]
        dots = dots[is_candidate]
        for (start, end), residuals in steps:
            dots += np.vecdot(self.units[left, start:end], self.units[right, start:end])
            is_candidate = (
                dots + residuals[left] * residuals[right]
                >= threshold - ROUNDING_TOLERANCE
            )
            left = left[is_candidate]
            right = right[is_candidate]
            dots = dots[is_candidate]

        borderline = np.flatnonzero(dots < threshold + ROUNDING_TOLERANCE)
        u = self.given[left[borderline]]
        v = self.given[right[borderline]]
        dots[borderline] = np.vecdot(u, v) / np.sqrt(np.vecdot(u, u) * np.vecdot(v, v))
        return left[dots >= threshold], right[dots >= threshold]


def cluster_by_embedding(
    vectors: DataFrame,
    *,
    threshold: float = COSINE_THRESHOLD,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they have the same label and vector dimension, and their double-precision cosine
    similarity is at least ``threshold``. If ``label_column`` is None, labels are ignored. ``component_id`` is the
    smallest id in the row's connected component, and the row with that id is kept.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or has a null or non-finite
    element. Duplicate rows are linked to each other. Rows with a null id are linked too, and are kept only if every
    id in their component is null. Exact duplicates are compared once but all count towards ``n_links``.
    ``block_rows`` limits the task size and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies from -1 to 1")
    label = F.col(label_column) if label_column else F.lit(0)
    df = vectors.select(
        F.col(id_column).alias("id"),
        label.alias("label"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = F.coalesce(
        F.isnotnull("label") & is_finite & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    keyed = df.filter(is_valid).withColumn("node", content_hash("label", "vector"))

    grouped = keyed.groupBy(
        "node", content_hash("label", F.size("vector")).alias("pool")
    )
    nodes = materialize(
        grouped.agg(F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    )
    links = materialize(
        _compare_tiles(nodes, compute_principal_axes(nodes), threshold, block_rows)
    )

    exact_links = nodes.select("node", (F.col("copies") - 1).alias("n_links"))
    counts = (
        exact_links.union(links.select("node", "n_links"))
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    members = materialize(keyed.select("id", "node").join(materialize(counts), "node"))
    clustered = with_component_ids(
        members, links.filter("node != root").select("node", "root")
    )
    singletons = df.filter(~is_valid).select("id", F.lit(0).cast("long"), "id")
    result = clustered.select("id", "n_links", "component_id").union(singletons)
    return result.withColumn("kept", F.expr("id <=> component_id")).withColumnRenamed(
        "id", id_column
    )


def compute_principal_axes(nodes: DataFrame) -> np.ndarray:
    """Return the principal axes as orthonormal columns, in descending eigenvalue order.

    Only vectors of the most common dimension are used; the others are not rotated. Each task computes a partial
    second-moment matrix of its unit vectors, and only the summed matrix is collected to the driver.
    """
    dim_counts = nodes.groupBy(F.size("vector").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return np.eye(0)
    dim = most_common.length

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dim, dim))
        for normalized in (
            _normalize_rows(_to_scaled_matrix(batch["vector"])) for batch in batches
        ):
            products += normalized.T @ normalized
        yield pa.record_batch(
            {"cell": np.arange(products.size), "product": products.ravel()}
        )

    df = nodes.filter(F.size("vector") == dim).select("vector")
    cells = (
        df.mapInArrow(sum_outer_products, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
        .toArrow()
    )
    moments = cells.sort_by("cell")[1].to_numpy().reshape(dim, dim)
    return np.ascontiguousarray(np.linalg.eigh(moments).eigenvectors[:, ::-1])


def find_candidate_tiles(blocked: DataFrame, max_distance: float) -> DataFrame:
    """Return each ``pool``'s block pairs (``left`` <= ``right``) within ``max_distance`` along ``coordinate``.

    A pool's blocks are numbered consecutively along the coordinate, so a block's candidates form a contiguous range.
    A sweep line over two events per block finds the end of each range, and the ranges are exploded in parallel.
    """
    extents = blocked.groupBy("pool", "block").agg(
        F.min("coordinate").alias("low"), F.max("coordinate").alias("high")
    )
    endpoints = F.array("low", F.col("high") + max_distance)
    events = extents.select(
        "pool", "block", F.posexplode(endpoints).alias("is_horizon", "place")
    )
    sweep_window = Window.partitionBy("pool").orderBy("place", "is_horizon")
    ranges = events.withColumn(
        "last",
        F.max(F.when(F.col("is_horizon") == 0, F.col("block"))).over(sweep_window),
    )
    ranges = ranges.filter("is_horizon = 1").repartition(
        task_count(blocked), "pool", "block"
    )
    return ranges.select(
        "pool",
        F.col("block").alias("left"),
        F.explode(F.sequence("block", "last")).alias("right"),
    )


def _compare_tiles(
    nodes: DataFrame, axes: np.ndarray, threshold: float, block_rows: int
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its ``n_links`` and union-find ``root`` in that tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        rotated = RotatedVectors(tile["vector"].combine_chunks(), axes)
        copies = tile["copies"].to_numpy()
        sides = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
            for side in ("left", "right")
        )
        lefts, rights = (
            np.array_split(side, math.ceil(len(side) / SUBTILE_ROWS)) for side in sides
        )
        union_find = UnionFind(len(tile))
        link_counts = np.zeros(len(tile), np.int64)
        for left, right in (
            (left, right) for left in lefts for right in rights if left[0] < right[-1]
        ):
            src, dst = rotated.close_pairs(left, right, threshold)
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            union_find.link(src, dst)
        result = {
            "node": tile["node"],
            "root": tile["node"].take(union_find.roots()),
            "n_links": link_counts,
        }
        return pa.table(result).filter(link_counts > 0)

    ranked = with_global_rank(
        materialize(_with_first_coordinate(nodes, axes)),
        ["pool", "coordinate", "node"],
        "rank",
    )
    blocked = ranked.withColumn("block", F.floor(F.col("rank") / block_rows))
    # Unit vectors that meet the cosine threshold are at most this far apart along any axis.
    tiles = find_candidate_tiles(
        blocked, math.sqrt(2 - 2 * threshold + ROUNDING_TOLERANCE)
    )
    lookup = tiles.select(
        "pool",
        "left",
        "right",
        F.explode(F.array_distinct(F.array("left", "right"))).alias("block"),
    )
    # The optimiser underestimates the size of the exploded ranges, so hint a sort-merge join to prevent a broadcast.
    grouped = (
        blocked.join(lookup.hint("merge"), ["pool", "block"])
        .drop("coordinate")
        .groupBy("pool", "left", "right")
    )
    return grouped.applyInArrow(
        compare_tile, "node binary, root binary, n_links bigint"
    )


def _with_first_coordinate(nodes: DataFrame, axes: np.ndarray) -> DataFrame:
    @F.arrow_udf("double")
    def first_coordinate(vectors: pa.Array) -> pa.Array:
        coordinates = np.zeros(len(vectors))
        matches_dim = vectors.value_lengths().to_numpy() == len(axes)
        if matches_dim.any():
            coordinates[matches_dim] = (
                _normalize_rows(_to_scaled_matrix(vectors.filter(matches_dim)))
                @ axes[:, 0]
            )
        return pa.array(coordinates)

    return nodes.withColumn("coordinate", first_coordinate("vector"))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
