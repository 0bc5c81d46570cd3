"""Document-level text statistics for quality filtering: lengths, character classes and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kilocast.llm.texts import (
    Words,
    to_byte_buffer,
    hash_strings,
    segment_ids,
    hash_shingles,
    segment_sums,
)

# ASCII character classes. Any other ASCII character counts as "symbol", and everything else as "non_ascii".
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "white_space": string.whitespace,
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "markup": "|<>[]{}/\\=_",
}
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20
PHRASE_WORDS = 3

STATISTIC_NAMES = (
    *(
        "characters",
        "words",
        "lines",
        "characters_per_word",
        "words_per_line",
        "words_per_full_stop",
    ),
    *(
        f"{char_class}_share"
        for char_class in (*CHARACTER_CLASSES, "symbol", "non_ascii")
    ),
    *("short_word_share", "long_word_share"),
    *(
        f"{metric}_{unit}_share"
        for unit in ("word", "phrase", "line")
        for metric in ("repeated", "commonest")
    ),
)

_SYMBOL, _NON_ASCII, _CONTINUATION = range(
    len(CHARACTER_CLASSES), len(CHARACTER_CLASSES) + 3
)
_ASCII_TO_CLASS = {
    ord(char): char_class
    for char_class, chars in enumerate(CHARACTER_CLASSES.values())
    for char in chars
}
_BYTE_TO_CLASS = bytes(
    [
        *(_ASCII_TO_CLASS.get(byte, _SYMBOL) for byte in range(128)),
        *[_CONTINUATION] * 64,
        *[_NON_ASCII] * 64,
    ]
)
# Number of hash bits replaced by the text index when counting repeats.
_TEXT_BITS = 16


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of finite ``STATISTIC_NAMES`` values independently for each text in a slice. Runs inside a task."""
    data, offsets = to_byte_buffer(texts)
    bins = segment_ids(offsets) * (_CONTINUATION + 1) + np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    class_counts = np.bincount(
        bins, minlength=len(texts) * (_CONTINUATION + 1)
    ).reshape(-1, _CONTINUATION + 1)[:, :-1]
    char_counts = class_counts.sum(axis=1)
    period_counts = class_counts[:, _ASCII_TO_CLASS[ord(".")]]

    words = Words(texts)
    lines = pc.split_pattern(texts, "\n")
    word_hashes = words.hashes()
    phrases = words.shingles(PHRASE_WORDS)
    line_offsets = lines.offsets.to_numpy()
    word_counts = np.diff(words.bounds)
    line_counts = np.diff(line_offsets)
    word_bytes = np.diff(words.starts) - 1
    return np.column_stack(
        [
            *(char_counts, word_counts, line_counts),
            *(
                _safe_ratio(char_counts, word_counts),
                _safe_ratio(word_counts, line_counts),
                _safe_ratio(word_counts, period_counts),
            ),
            _safe_ratio(class_counts, char_counts[:, None]),
            _safe_ratio(
                segment_sums(word_bytes <= SHORT_WORD_BYTES, words.bounds), word_counts
            ),
            _safe_ratio(
                segment_sums(word_bytes > LONG_WORD_BYTES, words.bounds), word_counts
            ),
            *_repetition_ratios(word_hashes, words.bounds),
            *_repetition_ratios(hash_shingles(word_hashes, phrases), phrases.bounds),
            *_repetition_ratios(hash_strings(lines.flatten()), line_offsets),
        ]
    )


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that repeat any earlier item and that repeat the most frequent one."""
    keys = np.sort(
        segment_ids(offsets).astype(np.uint64) << (64 - _TEXT_BITS)
        | hashes >> _TEXT_BITS
    )
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    run_offsets = np.searchsorted(run_starts, offsets)
    item_counts = np.diff(offsets)
    max_repeats = np.zeros(len(item_counts), np.int64)
    max_repeats[item_counts > 0] = np.maximum.reduceat(
        np.diff(run_starts, append=len(keys)) - 1, run_offsets[:-1][item_counts > 0]
    )
    return _safe_ratio(item_counts - np.diff(run_offsets), item_counts), _safe_ratio(
        max_repeats, item_counts
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
