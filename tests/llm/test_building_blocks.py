import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilocast.llm.bloom import build_membership_filter, build_duplicate_filter
from kilocast.llm.components import connected_components
from kilocast.llm.frames import sanitize_text, with_global_rank
from kilocast.llm.texts import Words, iter_slices
from tests.llm import brute_force
from tests.support import create_dataframe


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aBé \t\n\x1c ", max_size=20), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_batched_shingles_match_per_text_brute_force(texts, length):
    words = Words(pa.array(["skipped", *texts])[1:])
    shingles = words.shingles(length)
    spans = zip(words.starts[shingles.first], words.starts[shingles.end] - 1)
    decoded = [words.data[start:end].tobytes().decode() for start, end in spans]
    actual = [
        decoded[first:end] for first, end in zip(shingles.bounds, shingles.bounds[1:])
    ]
    assert actual == [brute_force.shingles(text, length) for text in texts]


def test_slices_cover_each_row_once_and_limit_size_excluding_first_row():
    texts = pa.array(["x" * size for size in (0, 5000, 3, 900, 0, 0, 2500, 10)])
    chunks = [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 1000)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[1:])) <= 1000 for chunk in chunks)


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert invalid_df.select(sanitize_text("text")).first()[0] == "a�b"


def test_ranks_have_no_gaps_across_partitions(spark):
    df = spark.range(60_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("key")
    )
    ranked_df = with_global_rank(df, ["key"], "rank")
    assert ranked_df.rdd.getNumPartitions() > 1
    assert ranked_df.toArrow().sort_by("key")["rank"].to_pylist() == list(range(60_000))


@pytest.mark.parametrize(("max_bytes", "most_strangers"), [(2**20, 0.02), (256, 1.0)])
def test_duplicate_filter_has_no_false_negatives_and_respects_size_limit(
    spark, max_bytes, most_strangers
):
    ids_df = (
        spark.range(100_000)
        .union(spark.range(1000))
        .union(spark.range(5000).select(F.lit(7).cast("long")))
    )
    bloom_filter = build_duplicate_filter(
        ids_df.select(F.xxhash64("id").alias("hash")), max_bytes
    )
    matches = bloom_filter.admits(
        spark.range(100_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    )
    assert bloom_filter.words.value.nbytes <= max_bytes
    assert matches[:1000].all() and matches[1000:].mean() <= most_strangers


def test_membership_filter_matches_all_members_with_few_false_positives(spark):
    bloom_filter = build_membership_filter(spark.range(3000), F.xxhash64("id"))
    matched_ids = {
        row.id
        for row in spark.range(30_000)
        .filter(bloom_filter.may_hold(F.xxhash64("id")))
        .collect()
    }
    assert matched_ids >= set(range(3000)) and len(matched_ids) < 3100


@pytest.mark.parametrize("links_per_task", [0, 10**6])
def test_connected_components_of_path_and_star_graphs_across_tasks(
    spark, links_per_task
):
    path = np.random.default_rng(0).permutation(150).tolist()
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (1000, 1001),
        (1001, 1000),
        (7, 7),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    roots_df = connected_components(
        create_dataframe(session, edges, "a bigint, b bigint"), links_per_task
    )
    expected = brute_force.min_reachable_nodes(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots_df.collect()) == sorted(expected.items())
