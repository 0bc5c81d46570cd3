"""Byte-pair encoding (BPE) and decoding of full texts, using an automaton compiled from the merge rules.

Output matches the ``tokenizers`` library without added special tokens, truncation or padding. The library is
used only for normalization and pre-tokenization, so both implementations share the same Unicode tables.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.llm.frames import sanitize_text, with_struct_fields
from kilocast.llm.merge_automaton import MergeAutomaton
from kilocast.llm.pieces import (
    PieceCache,
    supports_piecewise_encoding,
    is_plain,
    apply_tokenizer,
)
from kilocast.llm.texts import Kernel, from_byte_buffer

ROUND_TRIP_SCHEMA = "n_tokens bigint, packed_ids binary, decoded string"
ROWS_PER_DECODE = 256
REMEMBERED_WORDS, REMEMBERED_LENGTH = 2**17, 32
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class Vocabulary:
    """A BPE vocabulary compiled from a ``tokenizers`` file. Executors do not need access to the file.

    Raises:
        ValueError: If the file uses options whose encoding or decoding cannot be reproduced by the merges alone.
    """

    def __init__(self, path: str):
        content = Path(path).read_bytes()
        spec = json.loads(content)
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        _check_supported(spec)
        ids = spec["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | self._specials).items()
        }
        size = max(id_to_token) + 1
        suffix = spec["model"].get("end_of_word_suffix") or ""

        self._automaton = MergeAutomaton(
            size, [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        )
        self._symbols = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        self._last_symbols = {
            token[0]: token_id
            for token, token_id in ids.items()
            if token and token[1:] == suffix
        }
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._cut = supports_piecewise_encoding(spec)
        self._decodes_bytes = spec["decoder"] is not None
        to_bytes = _make_byte_decoder() if self._decodes_bytes else str.encode
        self._labels = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(size)
            ],
            pa.binary(),
        )

    def encoder(self) -> Kernel:
        """Return a function that encodes texts as lists of token ids. For use inside a task."""
        encode_piece = self._piece_encoder()
        cache = PieceCache(
            lambda pieces: pa.array(map(encode_piece, pieces), pa.list_(pa.int32())),
            cut=self._cut,
        )

        def encode(texts: pa.Array) -> pa.Array:
            pieces, text_offsets = cache(texts)
            return pa.ListArray.from_arrays(
                pieces.offsets.take(text_offsets), pieces.values
            )

        return encode

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids by joining the corresponding tokens. Unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._labels)))
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        if tokens.null_count:
            offsets = np.searchsorted(np.flatnonzero(tokens.is_valid()), offsets)
        sequences = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        if not self._decodes_bytes:
            return pc.binary_join(sequences, b" ").cast(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(sequences, b"").to_pylist()
            ],
            pa.string(),
        )

    def _piece_encoder(self) -> Callable[[str], list[int]]:
        apply_merges = self._automaton.encoder()
        get_id = self._symbols.get
        get_final_id = self._last_symbols.get
        normalize = (
            self._normaliser.normalize_str if self._normaliser is not None else str
        )
        pre_tokenize = self._splitter.pre_tokenize_str
        special_tokens = sorted(self._specials, key=len, reverse=True)
        split_on_special_tokens = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split

        def encode_word(word: str) -> tuple[int, ...]:
            symbols = [*map(get_id, word[:-1]), get_final_id(word[-1])]
            return tuple(
                apply_merges(
                    [sym for sym in symbols if sym is not None]
                    if None in symbols
                    else symbols
                )
            )

        encode_word_cached = lru_cache(REMEMBERED_WORDS)(encode_word)

        def encode_piece(piece: str) -> list[int]:
            ids = []
            for part in split_on_special_tokens(piece):
                if part in self._specials:
                    ids.append(self._specials[part])
                    continue
                for word, _ in pre_tokenize(normalize(part)):
                    ids += (
                        encode_word_cached(word)
                        if len(word) <= REMEMBERED_LENGTH
                        else encode_word(word)
                    )
            return ids

        return encode_piece


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, which is an empty array for null or empty text. Does not shuffle."""
    ids = apply_tokenizer(vocabulary.encoder, sanitize_text(text_column), "array<int>")
    return docs.withColumn("token_ids", ids)


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, keeping special tokens. Null or empty id lists decode to an empty string."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), ROWS_PER_DECODE):
                yield vocabulary.decode(ids[start : start + ROWS_PER_DECODE])

    return df.withColumn("decoded", decode(F.coalesce(ids_column, F.array())))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``packed_ids`` and the round-trip ``decoded`` text in a single pass.

    ``packed_ids`` holds little-endian uint32 values, the format trainers use for memory-mapped token files.
    Null or empty text has no tokens and decodes to an empty string. Does not shuffle.
    """

    def make_kernel() -> Kernel:
        encode = vocabulary.encoder()

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            packed = from_byte_buffer(
                ids.values.to_numpy().astype("<u4"),
                4 * ids.offsets.to_numpy().astype(np.int64),
            )
            fields = [
                ids.value_lengths().cast(pa.int64()),
                packed.cast(pa.binary()),
                vocabulary.decode(ids),
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_tokens", "packed_ids", "decoded"]
            )

        return round_trip

    return with_struct_fields(
        docs,
        apply_tokenizer(make_kernel, sanitize_text(text_column), ROUND_TRIP_SCHEMA),
    )


def _check_supported(spec: dict) -> None:
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"] is None:
        raise ValueError("The vocabulary must be a BPE model with a pre-tokenizer")
    if options := [
        option for option in _UNSUPPORTED_OPTIONS if spec["model"].get(option)
    ]:
        raise ValueError(f"Unsupported BPE options: {', '.join(options)}")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"Unsupported decoder: {spec['decoder']['type']}")
    if not all(map(is_plain, spec["added_tokens"])):
        raise ValueError(
            "Added tokens must match the raw text, without stripping or word boundaries"
        )


def _make_byte_decoder() -> Callable[[str], bytes]:
    """Build a byte-level token decoder. Printable Latin-1 bytes map to themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    table = {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }
    return lambda token: (
        bytes(map(table.get, token)) if table.keys() >= set(token) else token.encode()
    )
