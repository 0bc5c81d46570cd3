"""Remove lines repeated across many documents, such as menus, footers and disclaimers.

Most lines are unique. Two Bloom filters over the line hashes (seen once and seen twice) identify candidate
duplicates. Only those candidates are shuffled, and they are then counted exactly by their text.
"""

from collections.abc import Iterator
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.llm.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    build_membership_filter,
    build_duplicate_filter,
)
from kilocast.llm.frames import (
    content_hash,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from kilocast.llm.texts import hash_strings, segment_ids, iter_slices
from kilocast.session import materialize


class _CandidateLines(NamedTuple):
    """Lines in a batch that meet the minimum length for deduplication."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: pa.Array


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["smallest", "largest"] = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove repeated lines from ``docs``, and add ``n_lines`` (before removal) and ``n_dropped`` columns.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.
    A key with at least ``min_chars`` code points that appears in at least ``min_documents`` documents is kept in
    only one of them, which retains all its occurrences. ``keep`` selects that document by smallest or largest id.

    A null or empty text counts as one empty line and is returned unchanged. A document with all lines removed is
    returned with empty text. Rows that share an id count as one document. Rows with a null id are not counted and
    keep no repeated lines. ``max_filter_bytes`` limits the broadcast size and does not affect the result.
    """
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least 2 documents hold it")
    text = sanitize_text(text_column)
    row_key = content_hash(id_column, text)
    texts = docs.select(
        F.col(id_column).alias("id"), row_key.alias("row_key"), text.alias("text")
    )

    duplicate_filter = build_duplicate_filter(
        materialize(_compute_line_hashes(texts, min_chars)), max_filter_bytes
    )
    candidates = materialize(
        _find_duplicate_candidates(texts, min_chars, duplicate_filter)
    )
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    counts = candidates.groupBy("key").agg(
        F.count_distinct("id").alias("documents"), keep_agg("id").alias("keeper")
    )
    duplicates = materialize(counts.filter(F.col("documents") >= min_documents))
    lines_to_drop = candidates.join(duplicates, "key").filter(
        "id IS DISTINCT FROM keeper"
    )
    removals = materialize(
        lines_to_drop.groupBy("row_key").agg(F.collect_set("line").alias("lines"))
    )

    # Prefilter with a Bloom filter so the join shuffles only documents that may have lines to drop.
    key, dropped, lines = (
        unique_column_name(docs, base_name)
        for base_name in ("row_key", "lost", "lines")
    )
    may_match = build_membership_filter(
        removals, F.xxhash64("row_key"), max_filter_bytes
    ).may_hold(F.xxhash64(row_key))
    joined = (
        docs.filter(may_match)
        .withColumn(key, row_key)
        .join(removals.toDF(key, dropped), key, "left")
        .drop(key)
    )
    df = joined.union(
        docs.filter(~may_match).withColumn(dropped, F.lit(None))
    ).withColumn(lines, F.split(text, "\n"))
    return with_struct_fields(
        df, _remove_lines(F.col(lines), F.col(dropped), text_column)
    ).drop(dropped, lines)


def _iter_candidate_lines(texts: pa.Array, min_chars: int) -> Iterator[_CandidateLines]:
    for rows in iter_slices(texts):
        split = pc.split_pattern(pc.ascii_lower(texts[rows]), "\n")
        keys = pc.ascii_trim_whitespace(split.flatten())
        offsets = split.offsets.to_numpy()
        eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        row_ids = segment_ids(offsets)[eligible]
        yield _CandidateLines(
            rows.start + row_ids,
            (eligible - offsets[row_ids]).astype(np.int32),
            keys.take(eligible),
        )


def _compute_line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in _iter_candidate_lines(batch["text"], min_chars):
                yield pa.record_batch({"hash": hash_strings(lines.keys).view(np.int64)})

    return texts.select("text").mapInArrow(hash_lines, "hash bigint")


def _find_duplicate_candidates(
    df: DataFrame, min_chars: int, duplicate_filter: BloomFilter
) -> DataFrame:
    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in _iter_candidate_lines(batch["text"], min_chars):
                is_candidate = duplicate_filter.admits(hash_strings(lines.keys))
                doc_keys = batch.select(["id", "row_key"]).take(
                    lines.rows[is_candidate]
                )
                candidates = doc_keys.append_column(
                    "line", pa.array(lines.numbers[is_candidate])
                )
                yield candidates.append_column("key", lines.keys.filter(is_candidate))

    return df.mapInArrow(
        prefilter,
        StructType(
            [*df.drop("text").schema, *StructType.fromDDL("line int, key string")]
        ),
    )


def _remove_lines(lines: Column, dropped_indices: Column, text_column: str) -> Column:
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
    )
    cleaned_text = F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")
    return F.struct(
        F.when(dropped_indices.isNull(), F.col(text_column))
        .otherwise(cleaned_text)
        .alias(text_column),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(dropped_indices), F.lit(0))
        .cast("long")
        .alias("n_dropped"),
    )
