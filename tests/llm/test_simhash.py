import numpy as np
import pytest

from kilocast.llm import vantage
from kilocast.llm.jobs import simhash_report
from kilocast.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    create_df_with_conflicting_columns,
    generate_prose,
)
from tests.support import assert_rows_equal, create_dataframe


def generate_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints plus near-duplicates, each at Hamming distance 1-6 from an earlier fingerprint."""
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(0, 2**64, count // 3, np.uint64).tolist()
    while len(fingerprints) < count:
        bits_to_flip = rng.choice(64, rng.integers(1, 7), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_simhash_report_matches_brute_force(spark, corpus, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.connected_components(
        fingerprints, lambda left, right: (left ^ right).bit_count() <= 4
    )
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    assert_rows_equal(
        simhash_report(spark, corpus),
        [(n, f"{fingerprints[n]:016x}", component_ids[n]) for n in texts],
    )


@pytest.mark.parametrize(
    ("trees", "max_distance"), [(1, 4), (2, 4), (3, 4), (3, 7), (3, 0)]
)
def test_deep_vp_trees_find_exactly_the_pairs_within_max_distance(
    monkeypatch, trees, max_distance
):
    monkeypatch.setattr(vantage, "LEAF_COMPARISONS", 64)
    fingerprints = generate_fingerprints(1500)
    actual_pairs = set()
    for metric in vantage.build_tree_metrics(max_distance, trees):
        for query_indices, neighbor_indices in vantage.close_pairs(
            fingerprints, fingerprints, metric, max_distance
        ):
            actual_pairs.update(zip(query_indices, neighbor_indices))
    assert actual_pairs == set(
        zip(
            *np.nonzero(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
            )
        )
    )


@pytest.mark.parametrize("trees", [1, 3])
def test_sharded_neighbor_search_preserves_connected_components(spark, trees):
    fingerprints = generate_fingerprints(2000)
    nodes = fingerprints.view(np.int64).tolist()
    edges_df = vantage.find_neighbor_edges(
        create_dataframe(spark, zip(nodes), "node bigint"),
        4,
        trees=trees,
        shard_size=64,
    )
    pairs = np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4)
    expected = brute_force.min_reachable_nodes(
        nodes, [(nodes[i], nodes[j]) for i, j in pairs]
    )
    assert brute_force.min_reachable_nodes(nodes, edges_df.collect()) == expected


def test_clusters_and_deduplicates_edge_case_rows(spark):
    text_a, text_b, text_c = (generate_prose(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, f" {text_a}"),
        (5, text_b),
        (None, text_c),
        (7, None),
        (6, " "),
        (8, ""),
    ]
    clusters_df = cluster_by_simhash(
        create_df_with_conflicting_columns(spark, rows)
    ).select("doc_id", "component_id")
    assert_rows_equal(
        clusters_df,
        [
            (5, 5),
            (5, 5),
            (None, 5),
            (9, 5),
            (5, 5),
            (None, None),
            (7, 6),
            (6, 6),
            (8, 6),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        create_df_with_conflicting_columns(spark, rows)
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, text_a), (5, text_b), (None, text_c), (6, " ")],
    )
    assert_extra_columns_preserved(deduplicated_df)
