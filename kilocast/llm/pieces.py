"""Split texts at pre-tokenizer boundaries so that each distinct piece is encoded only once."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kilocast.llm.texts import (
    SPACE,
    Kernel,
    to_byte_buffer,
    from_byte_buffer,
    iter_slices,
)

PIECE_SLICE_BYTES = 2 * 2**20
MEMO_BYTES = 8 * 2**20

# Normalizers whose output for the text before an ASCII space or punctuation mark is independent of what follows.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Word-splitting regex used by vocabularies with end-of-word markers. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def apply_tokenizer(
    load_kernel: Callable[[], Kernel], text: Column, return_type: str
) -> Column:
    """Apply a tokenizer kernel to non-null ``text``. Each task loads the kernel once and reuses its cache."""

    @F.arrow_udf(return_type)
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or load_kernel()
            for rows in iter_slices(texts, PIECE_SLICE_BYTES):
                yield kernel(texts[rows])

    return tokenize.asNondeterministic()(text)


def supports_piecewise_encoding(spec: Mapping) -> bool:
    """Check whether a ``tokenizers`` spec is known to encode a text and its :class:`PieceCache` pieces identically."""
    first, *rest = list(_flatten_steps(spec["pre_tokenizer"], "pretokenizers")) or [{}]
    is_byte_level = first.get("type") == "ByteLevel" and first.get("use_regex", True)
    uses_word_pattern = (
        first.get("pattern") == {"Regex": _WORD_PATTERN}
        and first["invert"]
        and first["behavior"] == "Removed"
    )
    return bool(
        (is_byte_level or uses_word_pattern)
        and all(step["type"] == "ByteLevel" for step in rest)
        and not any(step.get("add_prefix_space") for step in (first, *rest))
        and all(
            step in _LOCAL_NORMALISERS
            for step in _flatten_steps(spec["normalizer"], "normalizers")
        )
        and all(
            is_plain(token) and set(token["content"]).isdisjoint(" \n.,")
            for token in spec["added_tokens"]
        )
    )


def is_plain(added_token: Mapping) -> bool:
    """Check whether an added token matches only its literal content, at any position in the raw text."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


class PieceCache:
    """Computes a value for each text piece and caches the results for the first ``MEMO_BYTES`` of pieces.

    Texts are split before a space or newline that follows a known non-whitespace character, and before a period
    or comma that follows an ASCII letter. If ``cut`` is false, each text is a single piece. Frequent pieces tend
    to appear early, so they end up in the cache.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], *, cut: bool):
        self._compute, self._cut = compute, cut
        self._known = pa.array([], pa.large_binary())
        self._values = compute([])

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the values of all pieces, and each text's offsets into it."""
        data, offsets = to_byte_buffer(texts)
        piece_offsets = _cuts(data, offsets) if self._cut else np.unique(offsets)
        num_cached = len(self._known)
        encoded = pa.concat_arrays(
            [self._known, from_byte_buffer(data, piece_offsets)]
        ).dictionary_encode()
        cache_misses = (
            encoded.dictionary[num_cached:]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        values = pa.concat_arrays([self._values, self._compute(cache_misses.tolist())])
        num_retained = (
            np.searchsorted(to_byte_buffer(encoded.dictionary)[1], MEMO_BYTES, "right")
            - 1
        )
        self._known, self._values = (
            encoded.dictionary[:num_retained],
            values[:num_retained],
        )
        return values.take(encoded.indices[num_cached:]), np.searchsorted(
            piece_offsets, offsets
        )


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    # Visible ASCII and two-byte characters from U+00C0 onward, none of which are whitespace.
    is_non_space = (data > SPACE) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (
        (data[1:] == SPACE) | (data[1:] == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _flatten_steps(step: Mapping | None, children_key: str) -> Iterator[Mapping]:
    if step and step["type"] == "Sequence":
        for child in step[children_key]:
            yield from _flatten_steps(child, children_key)
    elif step:
        yield step
