"""Local and distributed connected components for near-duplicate graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.session import materialize

EDGES_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets over the integers in ``range(size)``. Memory use is bounded regardless of the total edge count."""

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._count = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing each pair ``(left[i], right[i])``."""
        self._waiting.append((left, right))
        self._count += len(left) + 1
        if self._count > EDGES_PER_TASK:
            self.roots()

    def roots(self) -> np.ndarray:
        """Apply pending unions and return each element's root, the smallest member of its set."""
        if self._waiting:
            endpoints = np.array([np.concatenate(side) for side in zip(*self._waiting)])
            self._waiting, self._count = [], 0
            while endpoints.size:
                endpoints = self._roots[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
                np.minimum.at(self._roots, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(
                    grandparents := self._roots[self._roots], self._roots
                ):
                    self._roots = grandparents
        return self._roots


def build_star_edges(nodes: pa.Array, roots: np.ndarray) -> pa.Table:
    """Return a minimal edge set with the same components: one edge from each non-root ``node`` to its ``root``."""
    non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "node": nodes.take(non_root_indices),
            "root": nodes.take(roots[non_root_indices]),
        }
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    In each pass, tasks contract the edges in their own partition. A node that appears in several partitions
    connects its local roots, and these edges form the next, smaller graph (Lulli et al. 2017). The result is
    correct for any partitioning, so Spark can split the edges of a high-degree node. Only the final pass is
    forced into a single task, and it processes at most ``edges_per_task`` edges.
    """
    edges = edges.toDF("node", "root")
    parents_by_pass = []
    schema = edges.schema.toNullable()
    while not parents_by_pass or edges.count() > edges_per_task:
        symmetric_edges = edges.selectExpr(
            "inline(array((node, root), (root AS node, node AS root)))"
        )
        local_roots = materialize(
            symmetric_edges.hint("rebalance", "node").mapInArrow(
                _contract_edges, schema
            )
        )
        parents = materialize(
            local_roots.groupBy("node").agg(F.min("root").alias("parent"))
        )
        root_edges = (
            local_roots.join(parents, "node")
            .filter("root != parent")
            .select(F.col("parent").alias("node"), "root")
        )
        edges = materialize(root_edges.distinct())
        parents_by_pass.append(parents)
    roots = edges.coalesce(1).mapInArrow(_contract_edges, schema)
    for parents in reversed(parents_by_pass):
        joined = parents.join(
            roots.withColumnRenamed("node", "parent"), "parent", "left"
        )
        roots = joined.select("node", F.coalesce("root", "parent").alias("root"))
    return materialize(roots)


def with_component_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` of each member's ``node``, and the smallest ``id`` in its component as ``component_id``.

    Scans ``members`` twice. Duplicate nodes are aggregated map-side before the shuffle, and both joins are
    structured so adaptive query execution (AQE) can split skewed keys.
    """
    nodes = (
        members.groupBy("node")
        .agg(F.min("id").alias("id"))
        .join(connected_components(edges), "node", "left")
    )
    nodes = materialize(nodes.withColumn("root", F.coalesce("root", "node")))
    component_ids = materialize(
        nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    return members.join(nodes.drop("id").join(component_ids, "root"), "node")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "root") for batch in batches]
        )
        nodes = endpoints.unique().sort()
        union_find = UnionFind(len(nodes))
        union_find.link(*pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes.take(union_find.roots())})
