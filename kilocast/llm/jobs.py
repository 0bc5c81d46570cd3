"""Jobs that apply one corpus operator to a whole table, with the settings of our training corpus.

A job's ``source`` is a directory of Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality) and ``embeddings`` (vec_id, embedding, label). Each job returns one row per input row, with
digests in place of large values. The operators themselves return the texts, ids and spans.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.llm import mixing, quality
from kilocast.llm.boosting import BoostedTrees
from kilocast.llm.bpe import Vocabulary, encode_and_decode
from kilocast.llm.embedding_dedup import cluster_by_embedding
from kilocast.llm.frames import sanitize_text
from kilocast.llm.license_texts import BASE_PHRASES
from kilocast.llm.licenses import scan_licenses
from kilocast.llm.line_dedup import drop_repeated_lines
from kilocast.llm.sharding import assign_shards
from kilocast.llm.simhash import cluster_by_simhash
from kilocast.llm.token_counts import count_tokens
from kilocast.session import repartition_small_scan, materialize

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
FOLDS = 5
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``source``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_texts(spark: SparkSession, source: str) -> DataFrame:
    """Read the id and text of all documents and apply :func:`prepare_for_udfs`."""
    return prepare_for_udfs(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def prepare_for_udfs(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` if there are too few input files to use all cores.

    Also lowers the session's Arrow batch size unless it is already set. The default batch holds 64 MB of text,
    and both the executor JVM and each of its Python workers allocate memory for several batches.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return repartition_small_scan(docs, "doc_id")


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a relative tokenizer path against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def train_quality_classifier(docs: DataFrame, source: str) -> BoostedTrees:
    """Train a quality classifier on ``docs`` using the labels in ``source``, excluding the holdout set."""
    return quality.fit_quality_model(
        docs, read_table(docs.sparkSession, source, "labels").filter(~held_out())
    )


def remove_boilerplate_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents, keeping them only in the newest (largest id)."""
    return drop_repeated_lines(docs, min_chars=40, min_documents=5, keep="largest")


def compute_mix_rates(docs: DataFrame, size: Column, seed: int = 0) -> DataFrame:
    """Compute per-source sampling rates for a total budget of 150% of the corpus.

    Source weights cycle through 5, 2 and 1, and upsampling is capped at 2x. Each source uses the random draw
    closest to its target size. ``docs`` is scanned once.
    """
    doc_sizes = materialize(docs.select("doc_id", "source", size.alias("size")))
    rates = mixing.compute_sampling_rates(
        doc_sizes, F.col("size"), (5, 2, 1), total_share=1.5, max_repeats=2
    )
    return mixing.with_best_draws(rates, doc_sizes, F.col("size"), seed=seed)


def repeated_line_report(spark: SparkSession, source: str) -> DataFrame:
    """Remove boilerplate lines and report each document's line counts and a digest of its remaining text."""
    cleaned = remove_boilerplate_lines(read_texts(spark, source))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(sanitize_text("text"), 256).alias("kept_sha256"),
    )


def token_count_report(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = COUNTING_TOKENIZER,
    cache: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens.

    When a ``cache`` location is reused, only new texts are tokenized.
    """
    docs = read_texts(spark, source).withColumn(
        "n_bytes", F.octet_length(sanitize_text("text")).cast("long")
    )
    token_counts = count_tokens(docs, resolve_tokenizer_path(tokenizer), cache=cache)
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def simhash_report(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of 4-word shingles are within Hamming distance 4."""
    clusters = cluster_by_simhash(
        read_texts(spark, source), shingle_words=4, max_distance=4
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip_report(
    spark: SparkSession, source: str, *, tokenizer: str = ENCODING_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of both results."""
    round_trip = encode_and_decode(
        read_texts(spark, source), Vocabulary(resolve_tokenizer_path(tokenizer))
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return round_trip.select("doc_id", "n_tokens", *digests)


def shard_report(spark: SparkSession, source: str, *, shards: int = 8) -> DataFrame:
    """Assign each document a shard and a slot, so that shard row counts differ by at most one.

    Identical texts share a position on the hash ring. ``law`` names the quantity being balanced. ``grown_shard`` is
    null: assignment also depends on the other rows, so the id alone cannot determine the shard after adding one.
    """
    text = sanitize_text("text")
    docs = read_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.xxhash64(text).alias("key"),
    )
    return (
        assign_shards(docs, shards, key_column="key")
        .drop("key")
        .withColumn("grown_shard", F.lit(None).cast("int"))
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the ``held_out`` labels."""
    docs = read_texts(spark, source)
    score = quality.quality_score(train_quality_classifier(docs, source))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def source_mix_report(spark: SparkSession, source: str, *, seed: int = 0) -> DataFrame:
    """Sample the sources by weight, and report each source's target size and each document's sampled word count."""
    docs = read_table(spark, source, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    mixed = mixing.with_copy_counts(
        doc_sizes, compute_mix_rates(doc_sizes, F.col("size"), seed), seed=seed
    )
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licences it names or quotes, and report the positions of base phrase matches."""
    base_spans = F.filter(
        "spans",
        lambda span: span["is_phrase"] & span["label"].isin(*BASE_PHRASES.values()),
    )
    return scan_licenses(read_texts(spark, source)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def embedding_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.93, and flag each cluster's smallest id as kept."""
    return cluster_by_embedding(read_table(spark, source, "embeddings"), threshold=0.93)
