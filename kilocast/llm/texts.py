"""Executor-side text utilities: size-bounded batching, and word splitting and shingling with NumPy arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = b"\t\n\v\f\r "
SPACE = ord(" ")
SLICE_BYTES = 2**19
# Per-row overhead counted towards the slice size, so that a slice of empty texts is also bounded.
ROW_BYTES = 256
# 2^64 divided by the golden ratio: an odd number with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Kernel = Callable[[pa.Array], pa.Array]


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``size`` bytes, not counting the first text of each slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    )
    slice_starts = np.flatnonzero(
        np.diff(cumulative_bytes // size, prepend=-1)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)]))


def apply_text_kernel(kernel: Kernel, text: Column, return_type: str) -> Column:
    """Apply ``kernel`` to ``text`` in an Arrow UDF, one slice at a time. ``text`` must not contain nulls."""

    @F.arrow_udf(return_type)
    def text_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    return text_kernel.asNondeterministic()(text)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and its ``offsets`` without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` by segment. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


class Shingles(NamedTuple):
    """Shingles as word index ranges ``[first, end)``. Those of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    first: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


class Words:
    """A batch of texts split into words on ASCII ``separators``, with A-Z lowercased.

    Attributes:
        data: The concatenated words, each followed by one space.
        starts: The start offset of each word in ``data``, followed by the end offset of the last word.
        bounds: Word offsets per text. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        raw, offsets = to_byte_buffer(pc.binary_join_element_wise(texts, empty, space))
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        is_word_byte = data != SPACE
        is_word_end = np.roll(is_word_byte, 1) & ~is_word_byte
        self.data = data[is_word_byte | is_word_end]
        self.starts = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.bounds = np.searchsorted(np.flatnonzero(is_word_end), offsets)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word, including its trailing space."""
        return from_byte_buffer(self.data, self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.spellings().dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def shingles(self, length: int) -> Shingles:
        """Return all shingles of ``length`` words. A shorter text forms one shingle, or none if it has no words."""
        word_counts = np.diff(self.bounds)
        lengths = np.minimum(word_counts, length)
        shingle_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        offsets = counts_to_offsets(shingle_counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            self.bounds[:-1] - offsets[:-1], shingle_counts
        )
        return Shingles(starts, starts + np.repeat(lengths, shingle_counts), offsets)


def hash_shingles(word_hashes: np.ndarray, shingles: Shingles) -> np.ndarray:
    """Combine word hashes into an order-sensitive 64-bit hash of each shingle."""
    lengths = shingles.end - shingles.first
    hashes = np.zeros(len(lengths), np.uint64)
    for position in range(lengths.max(initial=0)):
        next_word_hashes = word_hashes[position:].take(shingles.first, mode="clip")
        hashes = np.where(
            position < lengths, hashes * HASH_MULTIPLIER + next_word_hashes, hashes
        )
    return hashes
