import inspect
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kilocast.llm import jobs
from kilocast.llm.minhash import cluster_by_minhash
from kilocast.session import materialize
from kilocast.sources.stored import StoredTable
from tests.llm import brute_force, made_up

REPORTS = [
    job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if name.endswith("_report")
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty_corpus"), empty=True)


@pytest.mark.parametrize(
    "job", [*REPORTS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []


def test_empty_input_returns_no_minhash_clusters(spark, empty_corpus):
    assert cluster_by_minhash(jobs.read_texts(spark, empty_corpus)).collect() == []


def test_pipeline_applies_all_stages_and_skips_them_on_rerun(
    spark, odd_corpus, tmp_path
):
    encoded_rows = corpus_pipeline.run(
        spark, odd_corpus, output=str(tmp_path)
    ).collect()
    stage_dfs = [
        StoredTable.open(spark, f"{tmp_path}/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes == jobs.read_table(spark, odd_corpus, "documents").dtypes
        for stage_df in stage_dfs
    )
    filtered_rows, trimmed_rows, deduplicated_rows, mixed_rows = (
        stage_df.collect() for stage_df in stage_dfs
    )

    retained_texts = {row.text for row in filtered_rows}
    assert retained_texts >= {
        made_up.generate_prose(seed, 40 + seed) for seed in range(100, 220)
    }
    assert retained_texts.isdisjoint(
        made_up.generate_low_quality_text(seed) for seed in range(60)
    )

    assert len(trimmed_rows) == len(filtered_rows) and all(
        row.n_chars == len(row.text or "") for row in trimmed_rows
    )
    footer_doc_ids = [
        [row.doc_id for row in rows if made_up.FOOTER in (row.text or "")]
        for rows in (filtered_rows, trimmed_rows)
    ]
    assert footer_doc_ids[1] == [max(footer_doc_ids[0])]

    fingerprints = {
        row.doc_id: brute_force.simhash(row.text or "") for row in trimmed_rows
    }
    component_ids = brute_force.connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 4
    )
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        set(component_ids.values())
    )

    assert (
        set(mixed_rows) <= set(deduplicated_rows)
        and max(Counter(mixed_rows).values()) == 2
    )

    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.ENCODING_TOKENIZER)
    )
    expected = sorted(
        (row.doc_id, tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        for row in mixed_rows
    )
    assert (
        sorted(
            (row.doc_id, np.frombuffer(row.packed_ids, "<u4").tolist())
            for row in encoded_rows
        )
        == expected
    )

    files_before_rerun = set(tmp_path.rglob("*"))
    assert corpus_pipeline.run(spark, odd_corpus, output=str(tmp_path)).count() == len(
        encoded_rows
    )
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_stages_handle_duplicates_nulls_and_extra_columns(spark, empty_corpus):
    rows = [(1, "same words", "xx", "a", 10)] * 2 + [
        (None,) * 5,
        (2, "other words", None, "a", None),
    ]
    docs_df = made_up.create_df_with_conflicting_columns(
        spark, rows, made_up.DOCUMENT_SCHEMA
    )
    expected_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, empty_corpus))
        row_counts.append(docs_df.count())
    assert row_counts[:3] == [4, 4, 3]
    made_up.assert_extra_columns_preserved(docs_df, "n_tokens")
