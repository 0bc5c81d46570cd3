"""Pipeline from raw documents to training tokens: filter, deduplicate lines and documents, mix sources, and encode.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage except the
last preserves the input columns. See each stage's underlying operator for how nulls, duplicates and ties are
handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.llm import jobs
from kilocast.llm.bpe import Vocabulary, encode_and_decode
from kilocast.llm.frames import unique_column_name
from kilocast.llm.mixing import mix_sources, word_count
from kilocast.llm.quality import drop_low_quality_documents
from kilocast.llm.simhash import drop_near_duplicates
from kilocast.session import resolve_output_folder
from kilocast.sources.stored import StoredTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table. Without labels, keep all documents."""
    docs = jobs.prepare_for_udfs(docs)
    return drop_low_quality_documents(docs, jobs.train_quality_classifier(docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents, and update ``n_chars`` for the modified texts."""
    docs, metadata_column = jobs.prepare_for_udfs(docs), unique_column_name(
        docs, "given"
    )
    cleaned = jobs.remove_boilerplate_lines(
        docs.select(
            "doc_id", "text", F.struct(docs.drop("text")["*"]).alias(metadata_column)
        )
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col(metadata_column)["n_chars"]
    )
    updates = {"text": F.col("text"), "n_chars": n_chars}
    return cleaned.select(
        *(
            updates.get(name, F.col(metadata_column)[name]).alias(name)
            for name in docs.columns
        )
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linking SimHashes within Hamming distance 4."""
    return drop_near_duplicates(
        jobs.prepare_for_udfs(docs), shingle_words=4, max_distance=4
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Repeated documents keep their id."""
    return mix_sources(docs, jobs.compute_mix_rates(docs, word_count("text")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``n_tokens``, ``packed_ids`` and the ``decoded`` text."""
    vocabulary = Vocabulary(jobs.resolve_tokenizer_path(jobs.ENCODING_TOKENIZER))
    return encode_and_decode(jobs.prepare_for_udfs(docs), vocabulary).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet under ``output``.

    Rerunning with the same ``output`` resumes an interrupted run after its last completed stage.
    """
    output = resolve_output_folder(spark, output)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs
