import json
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kilocast.llm.jobs import (
    COUNTING_TOKENIZER,
    token_count_report,
    resolve_tokenizer_path,
)
from kilocast.llm.pieces import supports_piecewise_encoding
from kilocast.llm.token_counts import CACHE_SCHEMA, TokenizerFile, count_tokens
from kilocast.sources.stored import StoredTable
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe

FRAGMENTS = [*" \n\t\r.,'!aZs1é×́ \u0085 ", "  ", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return TokenizerFile.read(path).counter()


def test_token_count_report_matches_reference_tokenizer(spark, corpus, texts, count):
    expected = [
        (doc_id, len(text.encode()), n := count(text), n > 1024)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(token_count_report(spark, corpus), expected)


@settings(deadline=None, database=None, max_examples=300)
@given(some=TEXTS)
def test_piecewise_counts_match_full_text_counts(counter, count, some):
    assert counter(pa.array(some)).to_pylist() == list(map(count, some))


def test_piecewise_encoding_is_unsupported_when_tokenizer_may_merge_words(path):
    spec = json.loads(Path(path).read_text())
    assert supports_piecewise_encoding(spec)
    assert not supports_piecewise_encoding({**spec, "normalizer": {"type": "Strip"}})
    assert not supports_piecewise_encoding({**spec, "pre_tokenizer": None})
    assert not supports_piecewise_encoding(
        {**spec, "pre_tokenizer": {**spec["pre_tokenizer"], "add_prefix_space": True}}
    )


@pytest.mark.parametrize("max_filter_bytes", [8, 2**20])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, path, count, max_filter_bytes
):
    options = {"cache": str(tmp_path), "max_filter_bytes": max_filter_bytes}
    initial_rows = [
        (1, "old text"),
        (1, "old text"),
        (None, None),
        (2, ""),
        *((3, f"old {n}") for n in range(30)),
    ]
    token_counts_df = count_tokens(
        create_df_with_conflicting_columns(spark, initial_rows), path, **options
    )
    assert_rows_equal(
        token_counts_df.select("text", "n_tokens"),
        [(text, count(text)) for _, text in initial_rows],
    )
    assert_extra_columns_preserved(token_counts_df, "n_tokens")

    # Overwrite the cached counts with a sentinel value to identify cache hits.
    cache = StoredTable(spark, str(tmp_path), CACHE_SCHEMA)
    cache.replace(cache.read().withColumn("n_tokens", F.lit(-1)))
    new_rows = [(4, "new text"), (5, "new text"), (6, "another new text")]
    token_counts_df = count_tokens(
        create_df_with_conflicting_columns(spark, initial_rows + new_rows),
        path,
        **options,
    )
    expected = [
        *((text, -1) for _, text in initial_rows),
        *((text, count(text)) for _, text in new_rows),
    ]
    assert_rows_equal(token_counts_df.select("text", "n_tokens"), expected)
    assert cache.read().count() == 32 + 2


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path, path):
    docs_df = create_dataframe(
        spark, [("Zwölf 12345",), ("ZWÖLF 12345",)], "text string"
    )
    other_tokenizer = "piece_bpe_32k.model"
    count_tokens(docs_df, path, cache=str(tmp_path), normalise=F.lower)
    token_counts_df = count_tokens(
        docs_df,
        resolve_tokenizer_path(other_tokenizer),
        cache=str(tmp_path),
        normalise=F.lower,
    )
    expected = len(
        sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(other_tokenizer)
        ).encode("zwölf 12345")
    )
    assert [row.n_tokens for row in token_counts_df.collect()] == [expected] * 2
    assert StoredTable.open(spark, str(tmp_path)).read().count() == 2
