"""Token counting backed by a cache, so that the same tokenizer never encodes the same content twice."""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.llm.bloom import MAX_FILTER_BYTES, build_membership_filter
from kilocast.llm.frames import unique_column_name, sanitize_text
from kilocast.llm.pieces import PieceCache, supports_piecewise_encoding, apply_tokenizer
from kilocast.llm.texts import Kernel, segment_sums
from kilocast.session import materialize, resolve_output_folder
from kilocast.sources.stored import StoredTable

CACHE_SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens bigint"
CACHE_KEY = ["tokenizer_digest", "content_digest"]
PIECES_PER_CALL = 4096


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` .json or ``sentencepiece`` .model file, sent to executors in the task closure."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read the tokenizer file at ``path``, which only needs to be accessible from the driver."""
        if not path.endswith((".json", ".model")):
            raise ValueError(f"A tokenizer file ends in .json or .model, unlike {path}")
        return cls(Path(path).read_bytes(), path.endswith(".model"))

    def digest(self) -> str:
        """Return a SHA-256 digest of the tokenizer library's name and version and the file content."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()

    def counter(self) -> Kernel:
        """Build a kernel that maps texts to token counts. Runs on executors."""
        if self.is_sentencepiece:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: pa.array(
                [len(processor.encode(text)) for text in texts.to_pylist()], pa.int64()
            )

        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count_piece_tokens(pieces: list[str]) -> pa.Array:
            counts = [np.zeros(0, np.int64)]
            for batch in batched(pieces, PIECES_PER_CALL):
                word_ids = tokenizer.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                ).word_ids
                counts.append(
                    np.bincount(np.array(word_ids, np.int64), minlength=len(batch))
                )
            return pa.array(np.concatenate(counts))

        piece_cache = PieceCache(
            count_piece_tokens,
            cut=supports_piecewise_encoding(json.loads(self.content)),
        )

        def count_text_tokens(texts: pa.Array) -> pa.Array:
            counts, offsets = piece_cache(texts)
            return pa.array(segment_sums(counts.to_numpy(), offsets))

        return count_text_tokens


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    cache: str | None = None,
    normalise: Callable[[Column], Column] = lambda text: text,
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``n_tokens`` to ``docs``, as counted by the tokenizer library without special tokens or truncation.

    ``cache`` is the location of a stored table of counts, keyed by the SHA-256 digests of the tokenizer version
    and the normalised content. Each distinct cache miss is encoded once, and the counts are appended atomically.
    If no location is given, an empty cache is created in the shared folder.

    Content is normalised by sanitising the text, applying ``normalise`` and replacing null with an empty string
    (0 tokens). The same content is hashed and encoded, so equal digests always have equal counts. Document IDs
    are ignored, and every duplicate row gets a count.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile.read(tokenizer_path)
    table = StoredTable(spark, resolve_output_folder(spark, cache), CACHE_SCHEMA)
    version = F.lit(tokenizer.digest())
    content = F.coalesce(normalise(sanitize_text(text_column)), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    contents = docs.select(
        version.alias("tokenizer_digest"),
        digest.alias("content_digest"),
        content.alias("text"),
    )

    def read_cache() -> DataFrame:
        return table.read().filter(F.col("tokenizer_digest") == version)

    lookups = materialize(
        contents.groupBy(*CACHE_KEY).count().join(read_cache(), CACHE_KEY, "left")
    )
    if not lookups.filter("n_tokens IS NULL").isEmpty():
        token_count = apply_tokenizer(tokenizer.counter, F.col("text"), "bigint")
        misses = _distinct_cache_misses(contents, lookups, max_filter_bytes)
        table.append(misses.select(*CACHE_KEY, token_count.alias("n_tokens")))

    key = unique_column_name(docs, "digest")
    count_col = unique_column_name(docs, "count")
    joined = docs.withColumn(key, digest).join(
        read_cache().drop("tokenizer_digest").toDF(key, count_col), key, "left"
    )
    return joined.withColumn("n_tokens", F.col(count_col)).drop(key, count_col)


def _distinct_cache_misses(
    contents: DataFrame, lookups: DataFrame, max_filter_bytes: int
) -> DataFrame:
    """Return one row of ``contents`` per uncached digest, using membership filters to shuffle less text.

    Texts known to be uncached and unique bypass the shuffle, and texts known to be cached are skipped. Only the
    remaining texts are shuffled, after map-side deduplication.
    """
    hashed = F.xxhash64("content_digest")
    seen = build_membership_filter(
        lookups.filter("n_tokens IS NOT NULL OR count > 1"), hashed, max_filter_bytes
    )
    candidates = lookups.filter("n_tokens IS NULL").filter(seen.may_hold(hashed))
    needs_dedup = seen.may_hold(hashed) & build_membership_filter(
        candidates, hashed, max_filter_bytes
    ).may_hold(hashed)
    deduped = (
        contents.filter(needs_dedup)
        .dropDuplicates(["content_digest"])
        .join(candidates, "content_digest", "semi")
    )
    return contents.filter(~seen.may_hold(hashed)).unionByName(deduped)
