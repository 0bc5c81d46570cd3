from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kilocast.llm import pieces
from kilocast.llm.bpe import Vocabulary, decode_ids, encode_and_decode, encode_texts
from kilocast.llm.jobs import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    bpe_round_trip_report,
    resolve_tokenizer_path,
)
from kilocast.llm.merge_automaton import MergeAutomaton
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_df_with_conflicting_columns,
    generate_prose,
)
from tests.llm.test_token_counts import TEXTS
from tests.support import assert_rows_equal, create_dataframe


@pytest.fixture(scope="module", params=[ENCODING_TOKENIZER, COUNTING_TOKENIZER])
def both(request) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


def test_report_matches_reference_tokenizer(spark, corpus, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(ENCODING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        results = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(result).hexdigest() for result in results))
        )
    assert_rows_equal(bpe_round_trip_report(spark, corpus), expected)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.lists(st.integers(0, 1)),
)
def test_automaton_matches_sequential_merges(pairs, word):
    merges = [
        (left % merged, right % merged, merged)
        for merged, (left, right) in enumerate(pairs, 2)
    ]
    text = "".join(chr(65 + symbol) for symbol in word)
    for left, right, merged in merges:
        text = text.replace(chr(65 + left) + chr(65 + right), chr(65 + merged))
    assert MergeAutomaton(2 + len(merges), merges).encoder()(word) == [
        ord(token) - 65 for token in text
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="out of order"):
        MergeAutomaton(4, [(2, 0, 3), (0, 1, 2)])


@settings(deadline=None, database=None, max_examples=200)
@given(some=TEXTS)
def test_encoding_and_decoding_match_reference_tokenizer(both, some):
    vocabulary, tokenizer = both
    ids = vocabulary.encoder()(pa.array(some))
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in some
    ]
    assert vocabulary.decode(ids).to_pylist() == [
        tokenizer.decode(token_ids, False) for token_ids in ids.to_pylist()
    ]


def test_full_cache_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_BYTES", 100)
    encode = both[0].encoder()
    for text in (generate_prose(seed, 200) for seed in range(4)):
        assert encode(pa.array([text])).to_pylist() == [
            both[1].encode(text, add_special_tokens=False).ids
        ]


def test_decode_skips_invalid_token_ids(spark, both):
    vocabulary, tokenizer = both
    df = create_dataframe(
        spark,
        [(1, [300, 10**6, None, -1, 127]), (2, None), (3, [])],
        "n int, token_ids array<int>",
    )
    expected = [(1, tokenizer.decode([300, 127])), (2, ""), (3, "")]
    assert_rows_equal(decode_ids(df, vocabulary).select("n", "decoded"), expected)


def test_byte_level_vocabulary_round_trips_edge_cases(spark):
    vocabulary = Vocabulary(resolve_tokenizer_path(COUNTING_TOKENIZER))
    docs_df = create_df_with_conflicting_columns(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    expected = [(text, text or "") for text in EDGE_CASE_TEXTS * 2]
    assert_rows_equal(
        decode_ids(encode_texts(docs_df, vocabulary), vocabulary).select(
            "text", "decoded"
        ),
        expected,
    )
    assert_extra_columns_preserved(encode_and_decode(docs_df, vocabulary), "n_tokens")
