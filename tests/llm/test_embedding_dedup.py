import numpy as np
import pyarrow as pa
import pytest

from kilocast.llm.embedding_dedup import (
    RotatedVectors,
    cluster_by_embedding,
    find_candidate_tiles,
)
from kilocast.llm.jobs import embedding_duplicate_report, read_table
from kilocast.llm.jobs_sql import EMBEDDING_DUPLICATE_REPORT_SQL
from tests.llm.made_up import create_df_with_conflicting_columns
from tests.support import assert_rows_equal, create_dataframe, run_sql


def test_report_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        embedding_duplicate_report(spark, corpus),
        run_sql(corpus, EMBEDDING_DUPLICATE_REPORT_SQL),
    )


def test_small_block_size_does_not_change_results(spark, odd_corpus):
    expected = run_sql(odd_corpus, EMBEDDING_DUPLICATE_REPORT_SQL)
    assert sum(expected["n_links"].to_pylist()) > 500
    assert_rows_equal(
        cluster_by_embedding(read_table(spark, odd_corpus, "embeddings"), block_rows=7),
        expected,
    )


def test_candidate_tiles_pair_only_nearby_blocks_in_same_pool(spark):
    rows = [
        ("a", 0, 0.0),
        ("a", 0, 1.0),
        ("a", 1, 1.0),
        ("a", 2, 2.0),
        ("a", 2, 2.5),
        ("a", 3, 4.0),
        ("b", 3, 0.0),
    ]
    tiles_df = find_candidate_tiles(
        create_dataframe(spark, rows, "pool string, block bigint, coordinate double"),
        1.0,
    )
    pairs = [(0, 0), (0, 1), (0, 2), (1, 1), (1, 2), (2, 2), (3, 3)]
    assert_rows_equal(tiles_df, [*(("a", *pair) for pair in pairs), ("b", 3, 3)])


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.93])
def test_early_termination_finds_all_similar_pairs(threshold):
    vectors = np.random.default_rng(0).normal(size=(300, 16)) * 0.7 ** np.arange(16)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    indices = np.arange(300)
    rotated = RotatedVectors(pa.array(list(vectors)), np.linalg.svd(unit_vectors).Vh.T)
    expected = set(
        zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)))
    )
    assert (
        expected
        and set(zip(*rotated.close_pairs(indices, indices, threshold))) == expected
    )


def test_handles_edge_cases_and_cosine_similarity_at_threshold(spark):
    rows = [
        *(
            (1, [3.0, 4.0], "a"),
            (2, [1e300, 0.0], "b"),
            (3, [1e-300, 0.0], "b"),
            (4, [0.0, 1.0], "a"),
        ),
        *(
            (5, [-1.0, 0.0], "a"),
            (5, [-1.0, 0.0], "a"),
            (None, [-2.0, 0.0], "a"),
            (None, None, "a"),
        ),
        *((6, [3.0, 4.0], None), (7, [3.0, 4.0], None)),
    ]
    vectors_df = create_df_with_conflicting_columns(
        spark, rows, "vec_id bigint, embedding array<double>, label string"
    )
    expected = [
        *((1, 1, 1, True), (2, 1, 2, True), (3, 1, 2, False), (4, 1, 1, False)),
        *((5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, True)),
        *((6, 0, 6, True), (7, 0, 7, True)),
    ]
    assert_rows_equal(cluster_by_embedding(vectors_df, threshold=0.8), expected)
