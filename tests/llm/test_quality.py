import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kilocast.llm.boosting import fit_trees
from kilocast.llm.jobs import quality_report
from kilocast.llm.quality import (
    fit_quality_model,
    drop_low_quality_documents,
    quality_score,
)
from kilocast.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_df_with_conflicting_columns,
    generate_low_quality_text,
    generate_prose,
    write_tables,
)
from tests.support import assert_rows_equal, create_dataframe

LABEL_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_exceeds_baseline(spark, corpus, texts):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    }
    rows = quality_report(spark, corpus).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, is_held_out(doc_id)) for doc_id in texts
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_rows = [
        row for row in rows if row.held_out and labels.get(row.doc_id) is not None
    ]
    true_labels = np.array([labels[row.doc_id] for row in eval_rows])
    assert np.mean(true_labels == [row.predicted for row in eval_rows]) > max(
        0.9, true_labels.mean()
    )


def test_held_out_labels_do_not_affect_scores(spark, odd_corpus, tmp_path):
    labels = pq.read_table(f"{write_tables(tmp_path)}/labels.parquet")
    corrupted_labels = [
        {**row, "quality": 0} if is_held_out(row["doc_id"]) else row
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(corrupted_labels[::-1], labels.schema),
        tmp_path / "labels.parquet",
    )
    assert_rows_equal(
        quality_report(spark, str(tmp_path)),
        quality_report(spark, odd_corpus).toArrow(),
        tolerance=0,
    )


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    model = fit_trees(features[:3000], labels[:3000])
    assert np.mean((model.predict(features[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(
            STATISTIC_NAMES,
            text_statistics(pa.array(["Go go go go é.\nx\nx"]))[0],
            strict=True,
        )
    )
    expected = {
        **{
            "characters": 18,
            "words": 7,
            "lines": 3,
            "upper_case_share": 1 / 18,
            "non_ascii_share": 1 / 18,
        },
        **{
            "repeated_word_share": 4 / 7,
            "commonest_word_share": 3 / 7,
            "repeated_phrase_share": 1 / 5,
        },
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_text_statistics_are_finite_and_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batch_statistics = text_statistics(pa.array(texts))
    assert np.isfinite(batch_statistics).all()
    assert np.array_equal(
        batch_statistics,
        np.vstack([text_statistics(pa.array([text])) for text in texts]),
    )


def test_filters_low_quality_text_with_capped_training_sample_and_edge_case_rows(spark):
    prose_rows = [(n, generate_prose(n, 80)) for n in range(90)]
    low_quality_rows = [(100 + n, generate_low_quality_text(n)) for n in range(90)]
    labels = [
        *((n, 1) for n, _ in prose_rows * 2),
        *((n, 0) for n, _ in low_quality_rows),
        (None, 0),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, [*prose_rows, prose_rows[0], (None, prose_rows[1][1]), *low_quality_rows]
    )
    model = fit_quality_model(
        docs_df, create_dataframe(spark, labels, LABEL_SCHEMA), max_training_rows=120
    )
    filtered_df = drop_low_quality_documents(docs_df, model)
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [*prose_rows, prose_rows[0], (None, prose_rows[1][1])],
    )
    assert_extra_columns_preserved(filtered_df)


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = create_df_with_conflicting_columns(
        spark, [(1, None), (2, ""), (3, "words")]
    )
    model = fit_quality_model(docs_df, create_dataframe(spark, [], LABEL_SCHEMA))
    assert_rows_equal(docs_df.select(quality_score(model)), [(0.5,)] * 3)
