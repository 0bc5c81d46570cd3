"""Blocked Bloom filters over 64-bit hashes, built with Spark and broadcast within a size limit.

Each hash sets four bits in a single 64-bit word, one per 16-bit lane (Putze, Sanders and Singler 2007). The
word index is a contiguous bit range of the hash, so a filter can be halved by ORing its two halves. Filters
are folded this way to fit the size limit. A denser filter has more false positives but never false negatives,
and all callers in this package verify candidates with an exact check.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.session import materialize

MAX_FILTER_BYTES = 64 * 2**20
HASHES_PER_WORD = 4
SEGMENT_WORDS = 2**14
BATCHES_PER_FILL = 128
# The low 16 bits of a hash select one bit in each 16-bit lane of a word; the remaining bits select the word.
QUARTERS = range(4)
PICK_BITS = 16
SEGMENT_SCHEMA = (
    "segment bigint, place array<smallint>, once array<bigint>, twice array<bigint>"
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose bit array, ``words``, is broadcast to all executors."""

    words: Broadcast

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the filter. For use inside a task."""
        indices, masks = _locate_bits(hashes, len(self.words.value))
        return self.words.value[indices] & masks == masks

    def may_hold(self, hash_column: Column) -> Column:
        """Return a boolean column indicating whether each row's hash might be in the filter."""

        @F.arrow_udf("boolean")
        def might_contain(hashes: pa.Array) -> pa.Array:
            return pa.array(self.admits(hashes.to_numpy()))

        return might_contain(hash_column)


def build_membership_filter(
    df: DataFrame, hash_column: Column, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter containing each row's hash. Scans ``df`` twice."""
    masks = (
        F.expr(f"shiftleft(1L, {16 * lane} + int((hash >> {4 * lane}) & 15))")
        for lane in QUARTERS
    )
    words = df.select(hash_column.alias("hash")).select(
        F.shiftrightunsigned("hash", PICK_BITS).alias("word"), sum(masks).alias("bits")
    )
    return _broadcast_filter(words, max_bytes)


def build_duplicate_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of the duplicate values in the ``hash`` column. Scans ``hashes`` twice.

    Each task builds sparse seen-once and seen-twice filters, sized for the whole table, and emits only the words
    it updated. Filters are merged by segment, so no process holds a full-size filter in memory. A bit is marked
    seen-twice if either input saw it twice or both saw it once. Only the seen-twice words are kept.
    """
    size = _next_power_of_two(hashes.count() // HASHES_PER_WORD)

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_FILL):
            indices, masks = _locate_bits(
                np.concatenate([batch["hash"].to_numpy() for batch in chunk]), size
            )
            indices, seen_once, seen_twice = _merge_filter_words(
                indices, masks, np.zeros_like(masks)
            )
            segments, segment_starts = np.unique(
                indices // SEGMENT_WORDS, return_index=True
            )
            offsets = pa.array(np.append(segment_starts, len(indices)), pa.int32())
            columns = (
                (indices % SEGMENT_WORDS).astype(np.int16),
                seen_once,
                seen_twice,
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in columns
            ]
            yield pa.record_batch(
                [segments, *list_arrays], names=["segment", "place", "once", "twice"]
            )

    def merge_segment(key: tuple, partials: pa.Table) -> pa.Table:
        columns = (
            partials[name].combine_chunks().flatten().to_numpy()
            for name in ("place", "once", "twice")
        )
        word_offsets, _, seen_twice = _merge_filter_words(*columns)
        all_lanes_set = (
            seen_twice.view(np.uint16).reshape(-1, len(QUARTERS)).all(axis=1)
        )
        indices = key[0].as_py() * SEGMENT_WORDS + word_offsets[all_lanes_set].astype(
            np.int64
        )
        return pa.table({"word": indices, "bits": seen_twice[all_lanes_set]})

    segments = (
        hashes.select("hash")
        .mapInArrow(build_partial_filters, SEGMENT_SCHEMA)
        .groupBy("segment")
    )
    return _broadcast_filter(
        materialize(segments.applyInArrow(merge_segment, "word bigint, bits bigint")),
        max_bytes,
    )


def _locate_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index in a filter of ``size`` words, and a mask with its four bits set."""
    hashes = hashes.view(np.int64)
    masks = sum(1 << (16 * lane + (hashes >> 4 * lane & 15)) for lane in QUARTERS)
    return hashes >> PICK_BITS & (size - 1), masks


def _merge_filter_words(
    indices: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the seen-once and seen-twice bitmasks by word index."""
    order = np.argsort(indices)
    indices = indices[order]
    seen_once = seen_once[order]
    seen_twice = seen_twice[order]
    step = 1
    while len(left := np.flatnonzero(indices[step:] == indices[:-step])):
        right = left + step
        seen_twice[right] |= seen_twice[left] | (seen_once[left] & seen_once[right])
        seen_once[right] |= seen_once[left]
        step *= 2
    is_last = np.diff(indices, append=-1) != 0
    return indices[is_last], seen_once[is_last], seen_twice[is_last]


def _broadcast_filter(words: DataFrame, max_bytes: int) -> BloomFilter:
    """Fold sparse (``word``, ``bits``) rows into a dense filter of at most ``max_bytes`` and broadcast it."""
    size = min(
        _next_power_of_two(words.count()), _next_power_of_two(max_bytes // 16 + 1)
    )
    folded = (
        words.groupBy((F.col("word") % size).alias("word"))
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    dense = np.zeros(size, np.int64)
    dense[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    return BloomFilter(words.sparkSession.sparkContext.broadcast(dense))


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()
