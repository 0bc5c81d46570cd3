import random

import pytest

from kilocast.llm.jobs import read_texts
from kilocast.llm.minhash import (
    MinHash,
    _assign_unmatched_tiles,
    estimate_jaccard,
    cluster_by_minhash,
)
from tests.llm import brute_force
from tests.llm.made_up import create_df_with_conflicting_columns, generate_prose
from tests.support import assert_rows_equal, create_dataframe


def exact_groups(texts: dict[int, str]) -> dict[int, int]:
    shingle_sets = {
        doc_id: set(brute_force.shingles(text, 5)) for doc_id, text in texts.items()
    }
    return brute_force.connected_components(
        shingle_sets, lambda left, right: brute_force.jaccard(left, right) >= 0.8
    )


def test_clusters_match_brute_force(spark, corpus, texts):
    assert_rows_equal(
        cluster_by_minhash(read_texts(spark, corpus)), exact_groups(texts).items()
    )


def test_multi_block_cluster_stays_connected(spark):
    rng = random.Random(0)
    versions = [generate_prose(0, 120).split()]
    for revision in range(90):
        words = list(rng.choice(versions[-12:]))
        for _ in range(rng.choice([1, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"edit{revision}"
        versions.append(words)
    texts = dict(enumerate(map(" ".join, versions)))
    expected = exact_groups(texts)
    assert 5 < len(set(expected.values())) < 45
    docs_df = create_dataframe(spark, texts.items(), "doc_id bigint, text string")
    assert_rows_equal(
        cluster_by_minhash(docs_df, MinHash(bands=40, band_rows=3), block_bytes=60_000),
        expected.items(),
    )


def test_chained_small_buckets_colocate_neighbours_with_bounded_replication(spark):
    nodes_df = spark.range(2000).toDF("node")
    candidates_df = nodes_df.selectExpr(
        "node", "0L AS cluster", "1L AS weight", "200L AS blocks", "node % 200 AS block"
    )
    bands_df = nodes_df.selectExpr("node", "array(node, node + 1) AS bands")
    assignments = _assign_unmatched_tiles(
        candidates_df,
        bands_df,
        create_dataframe(spark, [], "node bigint, root bigint"),
        10,
    ).toPandas()
    assert assignments.node.value_counts().max() <= 6
    tiles = assignments.groupby(["node", "asking"]).tile.agg(set)
    assert all(tiles[node, True] & tiles[node - 1, False] for node in range(1, 2000))


def test_estimate_jaccard_approximates_exact_similarity(spark):
    words = generate_prose(0, 400).split()
    pairs = [
        (
            " ".join(words),
            " ".join(words[:overlap]) + " " + generate_prose(1, 400 - overlap),
        )
        for overlap in (0, 150, 300, 400)
    ]
    pairs += [
        (None, " "),
        ("", "word"),
        ("Two  words", "two words"),
        ("two words", "words two"),
    ]
    pairs_df = create_dataframe(spark, pairs, "one string, other string")
    pairs_df = pairs_df.withColumns(
        {"a": MinHash().signature("one"), "b": MinHash().signature("other")}
    )
    for left, right, estimate in pairs_df.select(
        "one", "other", estimate_jaccard("a", "b")
    ).collect():
        exact = brute_force.jaccard(
            *(set(brute_force.shingles(text or "", 5)) for text in (left, right))
        )
        assert estimate == pytest.approx(exact, abs=0 if exact in (0, 1) else 0.12)


def test_clustering_handles_nulls_duplicate_ids_and_blank_texts(spark):
    text_a, text_b, text_c = (generate_prose(seed, 90) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, f"{text_a} x"),
        (5, text_b),
        (None, text_c),
        (7, None),
        (6, " "),
        (8, ""),
    ]
    expected = [
        (5, 5),
        (5, 5),
        (None, 5),
        (9, 5),
        (5, 5),
        (None, None),
        (7, 6),
        (6, 6),
        (8, 6),
    ]
    assert_rows_equal(
        cluster_by_minhash(create_df_with_conflicting_columns(spark, rows)), expected
    )
