"""Near-duplicate detection with SimHash (Charikar 2002): texts that share most shingles differ in few hash bits."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.llm.bloom import build_membership_filter
from kilocast.llm.components import with_component_ids
from kilocast.llm.frames import content_hash, unique_column_name, sanitize_text
from kilocast.llm.texts import Words, apply_text_kernel, segment_ids
from kilocast.llm.vantage import SHARD_SIZE, TREES, find_neighbor_edges
from kilocast.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's 64-bit fingerprint. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    Texts are split on ASCII whitespace and A-Z is lowercased. Shingles are space-joined and weighted by frequency.
    A text shorter than ``shingle_words`` forms a single shingle; null texts and texts without words hash to 0.
    """
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words),
        sanitize_text(text_column),
        "bigint",
    )


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    trees: int = TREES,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked, including those of texts without words. Rows
    with a null id are still linked; ``component_id`` is null only if every id in the component is null. Sharing an
    id does not link rows. ``trees`` and ``shard_size`` tune the search and do not affect the result.
    """
    fingerprints = docs.select(
        F.col(id_column).alias("id"), simhash(text_column, shingle_words).alias("node")
    )
    components = _cluster_fingerprints(fingerprints, max_distance, trees, shard_size)
    return components.select(
        F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id (nulls last) per :func:`cluster_by_simhash` cluster.

    Ties are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    """
    row_key = content_hash(id_column, sanitize_text(text_column))
    sort_key = F.struct(
        F.isnull(id_column).alias("no_id"),
        F.col(id_column).alias("id"),
        row_key.alias("row_key"),
    )
    fingerprints = docs.select(
        sort_key.alias("id"), simhash(text_column, shingle_words).alias("node")
    )
    key_status = (
        _cluster_fingerprints(fingerprints, max_distance, TREES, SHARD_SIZE)
        .groupBy("id.row_key")
        .agg(
            F.every(F.col("id.row_key") == F.col("component_id.row_key")).alias(
                "stays"
            ),
            F.count("*").alias("rows"),
        )
    )
    duplicates = materialize(key_status.filter("NOT stays OR rows > 1"))

    # Prefilter with a Bloom filter so that only possible duplicates are shuffled for the exact check.
    join_key = unique_column_name(docs, "row_key")
    bloom_filter = build_membership_filter(duplicates, F.xxhash64("row_key"))
    is_candidate = bloom_filter.may_hold(F.xxhash64(row_key))
    keys_to_drop = duplicates.filter("NOT stays").select(
        F.col("row_key").alias(join_key)
    )
    deduplicated = (
        docs.filter(is_candidate)
        .withColumn(join_key, row_key)
        .dropDuplicates([join_key])
        .join(keys_to_drop, join_key, "anti")
        .drop(join_key)
    )
    return docs.filter(~is_candidate).union(deduplicated)


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, trees: int, shard_size: int
) -> DataFrame:
    fingerprints = materialize(fingerprints)
    nodes = materialize(fingerprints.select("node").distinct())
    return with_component_ids(
        fingerprints,
        find_neighbor_edges(nodes, max_distance, trees=trees, shard_size=shard_size),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    shingles = words.shingles(shingle_words)
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        words.starts[shingles.first].data, (words.starts[shingles.end] - 1).data
    )
    hashes = (digest(data[start:end], HASH_SEED) for start, end in spans)
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(shingles.first)).view(np.uint8).reshape(-1, 8)
    )

    # Derive bit counts from per-text byte histograms to avoid unpacking 64 bits per shingle.
    bin_offsets = segment_ids(shingles.bounds) * 256
    histograms = (
        np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(-1, 256)
        for column in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    majority = 2 * bit_counts > np.diff(shingles.bounds)[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
