"""MinHash document signatures (Broder 1997) and near-duplicate detection.

The fraction of matching positions in two signatures estimates the Jaccard similarity of the texts' shingle sets.
Texts whose signatures match on an entire LSH band are candidates, and candidates are linked only if their exact
Jaccard similarity meets the threshold.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.llm.bloom import build_membership_filter, build_duplicate_filter
from kilocast.llm.components import (
    connected_components,
    build_star_edges,
    with_component_ids,
)
from kilocast.llm.frames import content_hash, sanitize_text
from kilocast.llm.texts import (
    HASH_MULTIPLIER,
    Words,
    counts_to_offsets,
    from_byte_buffer,
    apply_text_kernel,
    hash_shingles,
    iter_slices,
)
from kilocast.session import materialize

JACCARD_THRESHOLD = 0.8
BLOCK_BYTES = 8 * 2**20
# Fixed overhead added to each text's size, which bounds the number of texts per block.
TEXT_BYTES = 4096
EDGE_SCHEMA = "node binary, root binary"


@dataclass(frozen=True)
class MinHash:
    """A family of ``bands * band_rows`` hash permutations over shingles of ``shingle_words`` words.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer words forms a single shingle. Null
    texts and texts without words have no shingles and are treated as identical. With the default bands, a pair
    becomes a candidate with probability 0.998 at similarity 0.8, and 0.99995 at similarity 0.85.
    """

    shingle_words: int = 5
    bands: int = 21
    band_rows: int = 6
    seed: int = 0

    def signature(self, text_column: str) -> Column:
        """Return the text's signature: the minimum shingle hash under each permutation, four bytes each."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            signatures = self._signatures(*self._shingles(texts)).astype(
                ">u4", order="C"
            )
            return from_byte_buffer(
                signatures.ravel(), np.arange(len(texts) + 1) * signatures[0].nbytes
            ).cast(pa.binary())

        return apply_text_kernel(
            compute_signatures, sanitize_text(text_column), "binary"
        )

    def band_hashes(self, text_column: str) -> Column:
        """Return one hash per band of the text's signature. Each hash includes the band index."""

        def hash_bands(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(self._band_hashes(*self._shingles(texts))), pa.list_(pa.int64())
            )

        return apply_text_kernel(
            hash_bands, sanitize_text(text_column), "array<bigint>"
        )

    def verified_roots(
        self, texts: pa.Array, num_queries: int, threshold: float
    ) -> np.ndarray:
        """Link each of the first ``num_queries`` texts to all texts that share a band and meet ``threshold``.

        Runs inside a task. Returns the lowest index in each text's component. Already connected pairs are skipped.
        """
        shingle_batches = [self._shingles(texts[rows]) for rows in iter_slices(texts)]
        bands = np.concatenate(
            [self._band_hashes(hashes, offsets) for hashes, offsets in shingle_batches]
        )
        encoded = pa.array(
            np.concatenate([hashes for hashes, _ in shingle_batches])
        ).dictionary_encode()
        offsets = counts_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in shingle_batches])
        )
        shingle_sets = [
            encoded.indices[start:end].unique().to_numpy()
            for start, end in pairwise(offsets)
        ]

        roots = np.arange(len(texts))
        query_mask = np.zeros(len(encoded.dictionary), bool)
        for query in range(num_queries):
            unconnected = query + np.flatnonzero(roots[query:] != roots[query])
            query_mask[shingle_sets[query]] = True
            for candidate in unconnected[
                (bands[unconnected] == bands[query]).any(axis=1)
            ].tolist():
                if roots[candidate] != roots[query]:
                    intersection_size = np.count_nonzero(
                        query_mask.take(shingle_sets[candidate])
                    )
                    union_size = (
                        len(shingle_sets[query])
                        + len(shingle_sets[candidate])
                        - intersection_size
                    )
                    if not union_size or intersection_size / union_size >= threshold:
                        min_root, max_root = sorted(roots[[query, candidate]])
                        roots[roots == max_root] = min_root
            query_mask[shingle_sets[query]] = False
        return roots

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Coefficients ``a, b`` for the high 32 bits of ``(a * x + b) mod 2^64``, a universal family for odd ``a``."""
        coefficients = np.random.PCG64(self.seed).random_raw(
            (self.bands * self.band_rows, 2)
        )
        return coefficients | np.array([1, 0], np.uint64)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        shingles = words.shingles(self.shingle_words)
        hashes = hash_shingles(words.hashes(), shingles)
        # Mix the bits: shingle hashes are linear in their word hashes, and linear permutations would preserve that.
        return hashes ^ hashes >> 32, shingles.bounds

    def _signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.full(
            (len(self._permutations), len(offsets) - 1), 2**64 - 1, np.uint64
        )
        permuted = np.empty_like(hashes)
        starts = offsets[non_empty]
        for row, (multiplier, increment) in zip(min_hashes, self._permutations):
            np.multiply(hashes, multiplier, out=permuted)
            permuted += increment
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return min_hashes.T >> 32

    def _band_hashes(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        combined = np.arange(self.bands, dtype=np.uint64) << 32
        for row in (
            self._signatures(hashes, offsets)
            .reshape(-1, self.bands, self.band_rows)
            .transpose(2, 0, 1)
        ):
            combined = (combined + row) * HASH_MULTIPLIER
            combined ^= combined >> 32
        return combined.view(np.int64)


def estimate_jaccard(left: str, right: str) -> Column:
    """Return the fraction (0 to 1) of matching positions in two signature columns from the same hash family."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(4))
    matches = F.filter(
        starts,
        lambda start: F.substring(left, start, 4) == F.substring(right, start, 4),
    )
    return F.size(matches) * 4 / F.length(left)


def cluster_by_minhash(
    docs: DataFrame,
    hash_family: MinHash = MinHash(),
    *,
    threshold: float = JACCARD_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id and its ``component_id``, the smallest id reachable through verified edges.

    Identical texts map to the same node. Rows with a null id are still linked; ``component_id`` is null only if
    every id in the component is null. Sharing an id does not link rows. Buckets are not capped and pairs are not
    enumerated: only candidate texts are shuffled, in blocks of about ``block_bytes``. The block size does not
    affect the result.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    texts = texts.withColumn("node", content_hash("text"))
    weight = (F.octet_length("text").cast("long") + TEXT_BYTES).alias("weight")
    hashed_docs = materialize(
        texts.select(
            "id", "node", weight, hash_family.band_hashes("text").alias("bands")
        )
    )

    # A cluster is a set of nodes connected by shared bands. Its smallest node, the leader, is the cluster id.
    clustered = connected_components(
        _find_candidate_edges(hashed_docs)
    ).withColumnRenamed("root", "cluster")
    weights = hashed_docs.groupBy("node").agg(F.max("weight").alias("weight"))
    candidates = _assign_blocks(
        materialize(clustered.join(weights, "node")), block_bytes
    )

    def verify(assignments: DataFrame) -> DataFrame:
        return materialize(
            _find_verified_edges(
                texts, materialize(assignments), hash_family, threshold, block_bytes
            )
        )

    leader_edges = verify(_assign_leader_tiles(candidates))
    remaining_edges = verify(
        _assign_unmatched_tiles(candidates, hashed_docs, leader_edges, block_bytes)
    )
    components = with_component_ids(
        hashed_docs.select("id", "node"), leader_edges.union(remaining_edges)
    )
    return components.select(F.col("id").alias(id_column), "component_id")


def _find_candidate_edges(hashed_docs: DataFrame) -> DataFrame:
    """Link each node to the smallest node in each of its LSH buckets, giving one edge per member, not per pair."""
    bands = hashed_docs.select("node", F.explode("bands").alias("hash"))
    shared_bands = bands.filter(build_duplicate_filter(bands).may_hold(F.col("hash")))
    buckets = shared_bands.groupBy("hash").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    min_nodes = materialize(buckets.filter("first != last").drop("last"))
    return (
        shared_bands.join(min_nodes, "hash")
        .filter("node != first")
        .select("node", "first")
        .distinct()
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each cluster by total weight, adding its number of ``blocks`` and each member's ``block``."""
    block_counts = materialize(
        members.groupBy("cluster").agg(
            F.ceil(F.sum("weight") / block_bytes).alias("blocks")
        )
    )
    return materialize(
        members.join(block_counts, "cluster").withColumn(
            "block", F.pmod(F.xxhash64("node"), "blocks")
        )
    )


def _assign_leader_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each block to a tile with its cluster's leader, resolving clusters of true duplicates in linear time."""
    blocks = F.expr(
        "explode(if(node = cluster, sequence(0, blocks - 1), array(block)))"
    )
    assignments = candidates.withColumn("block", blocks)
    return assignments.select(
        "node",
        "weight",
        F.xxhash64("cluster", "block").alias("tile"),
        F.lit(True).alias("asking"),
    )


def _assign_unmatched_tiles(
    candidates: DataFrame,
    hashed_docs: DataFrame,
    leader_edges: DataFrame,
    block_bytes: int,
) -> DataFrame:
    """Assign tiles that pair a block of texts not yet linked to their leader with a block of the same cluster.

    A text is assigned to a tile only if it shares a band with the other side. A huge cluster of small buckets
    chained together by common passages therefore needs only a few tiles per text, regardless of its block count.
    """
    multi_block = candidates.filter("blocks > 1")
    unmatched = multi_block.join(
        leader_edges.withColumnRenamed("root", "cluster"), ["node", "cluster"], "anti"
    )
    unmatched = materialize(
        unmatched.filter("node != cluster").select("node", "cluster", "weight")
    )
    if unmatched.isEmpty():
        return _assign_leader_tiles(candidates).limit(0)
    bands = materialize(
        hashed_docs.select("node", "bands").distinct().join(multi_block, "node", "semi")
    )

    def explode_bands(members: DataFrame, axis: str) -> DataFrame:
        block_and_hash = F.col("block").alias(axis), F.explode("bands").alias("hash")
        return members.join(bands, "node").select(
            "node", "cluster", "weight", *block_and_hash
        )

    def assign_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
        # The optimizer underestimates the size of exploded rows, so hint a sort-merge join to prevent a broadcast.
        joined = left.join(
            right.drop("node", "weight").distinct().hint("merge"), ["cluster", "hash"]
        )
        return joined.select(
            "node", "weight", F.xxhash64("cluster", "row", "column").alias("tile")
        ).distinct()

    row_bands = explode_bands(_assign_blocks(unmatched, block_bytes), "row")
    column_bands = explode_bands(multi_block, "column")
    queries = assign_tiles(row_bands, column_bands)
    targets = assign_tiles(column_bands, row_bands)
    return queries.withColumn("asking", F.lit(True)).union(
        targets.withColumn("asking", F.lit(False))
    )


def _find_verified_edges(
    texts: DataFrame,
    assignments: DataFrame,
    hash_family: MinHash,
    threshold: float,
    block_bytes: int,
) -> DataFrame:
    """Shuffle texts to their assigned tiles and link the similar ones. Small tiles are batched into one UDF call."""
    num_batches = math.ceil(
        4 * (assignments.agg(F.sum("weight")).first()[0] or 0) / block_bytes
    )
    if not num_batches:
        return assignments.select("node", F.col("node").alias("root"))

    def verify_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("asking", "descending"), ("node", "ascending")])
        roots = hash_family.verified_roots(
            batch["text"].combine_chunks(),
            int(batch["asking"].to_numpy().sum()),
            threshold,
        )
        return build_star_edges(batch["node"].combine_chunks(), roots)

    node_hash = F.xxhash64("node")
    candidate_texts = (
        texts.drop("id")
        .filter(build_membership_filter(assignments, node_hash).may_hold(node_hash))
        .dropDuplicates(["node"])
    )
    batched = candidate_texts.join(assignments, "node").select(
        F.pmod("tile", F.lit(num_batches)).alias("call"), "node", "text", "asking"
    )
    return batched.groupBy("call").applyInArrow(verify_batch, EDGE_SCHEMA)
