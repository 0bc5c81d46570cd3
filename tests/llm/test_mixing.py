import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kilocast.llm.jobs import source_mix_report
from kilocast.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    with_copy_counts,
    with_best_draws,
    word_count,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        size_per_weight = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_source_mix_report_matches_brute_force_without_python_udfs(
    spark, corpus, texts
):
    sources = {
        row["doc_id"]: row["source"]
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }
    word_counts = {
        doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()
    }
    source_sizes = Counter()
    for doc_id, source in sources.items():
        source_sizes[source] += word_counts[doc_id]
    targets = compute_redistributed_targets(source_sizes)
    report_df = source_mix_report(spark, corpus)
    rows = report_df.collect()
    expected = [
        (doc_id, word_counts[doc_id], source_sizes[source], float(targets[source]))
        for doc_id, source in sources.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for row in rows:
        assert (
            row.taken == row.size * row.copies
            and abs(row.copies - row.target / row.source_size) < 1
        )
    assert not re.search(
        "Python|Pandas|Arrow", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_large_corpus_approximates_targets_regardless_of_partitioning(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "id % 50 AS size"
    )
    rates_df = compute_sampling_rates(docs_df, F.col("size"), {"0": 6, "1": 1})
    sampled_sizes = dict(
        mix_sources(docs_df, rates_df).groupBy("source").sum("size").collect()
    )
    assert sampled_sizes == pytest.approx(
        {"0": 1_470_000 * 6 / 7, "1": 1_470_000 / 7}, rel=0.03
    )
    copy_counts_df = with_copy_counts(docs_df, rates_df)
    assert copy_counts_df.exceptAll(
        with_copy_counts(docs_df.repartition(5), rates_df)
    ).isEmpty()
    assert not copy_counts_df.exceptAll(
        with_copy_counts(docs_df, rates_df, seed=1)
    ).isEmpty()


def test_best_draw_minimizes_target_error_for_small_skewed_sources(spark):
    size_expr = "CAST(pow(1 + pmod(hash(id), 40), 2) AS bigint) AS size"
    docs_df = spark.range(600).selectExpr(
        "id AS doc_id", "nullif(string(id % 12), '0') AS source", size_expr
    )
    rates_df = compute_sampling_rates(docs_df, F.col("size"), (3, 2))

    def compute_relative_errors(candidate_rates_df) -> dict:
        relative_error = F.abs(
            F.sum(F.col("size") * F.col("copies")) / F.max("target") - 1
        )
        return dict(
            with_copy_counts(docs_df, candidate_rates_df, seed=7)
            .groupBy("source")
            .agg(relative_error)
            .collect()
        )

    errors_by_draw = [
        compute_relative_errors(rates_df.withColumn("draw", F.lit(draw)))
        for draw in range(3)
    ]
    best_of_three = compute_relative_errors(
        with_best_draws(
            rates_df, docs_df.repartition(5), F.col("size"), draws=3, seed=7
        )
    )
    assert best_of_three == {
        source: min(errors[source] for errors in errors_by_draw)
        for source in errors_by_draw[0]
    }
    assert (
        max(
            compute_relative_errors(
                with_best_draws(rates_df, docs_df, F.col("size"), seed=7)
            ).values()
        )
        < 0.03
        < max(errors_by_draw[0].values())
    )


def test_best_draw_defaults_to_first_when_none_is_better(spark):
    rows = [(1, "whole", 4), (2, "unsized", None), (3, "absent", 4)]
    docs_df = create_df_with_conflicting_columns(
        spark, rows, "doc_id bigint, source string, size bigint"
    )
    rates_df = compute_sampling_rates(docs_df, F.col("size"), [1], total_share=3)
    best_draws_df = with_best_draws(
        rates_df, docs_df.where("source != 'absent'"), F.col("size")
    )
    assert_rows_equal(
        best_draws_df.select("source", "draw"),
        [("whole", 0), ("unsized", 0), ("absent", 0)],
    )


def test_excess_is_redistributed_until_no_source_exceeds_max_repeats(spark):
    docs_df = create_dataframe(
        spark,
        [("a", 10), ("b", 90), ("c", 200), ("d", None)],
        "source string, size bigint",
    )
    rates_df = compute_sampling_rates(
        docs_df, F.col("size"), (5, 2, 1), total_share=1.5, max_repeats=2
    )
    assert_rows_equal(
        rates_df.select("source", "rate"),
        [("a", 2.0), ("b", 2.0), ("c", 1.25), ("d", 0.0)],
    )
    capped_rates_df = compute_sampling_rates(
        docs_df, F.col("size"), (5, 2, 1), total_share=9, max_repeats=2
    )
    assert_rows_equal(
        capped_rates_df.select("source", "rate"),
        [("a", 2.0), ("b", 2.0), ("c", 2.0), ("d", 0.0)],
    )


def test_upsampling_preserves_edge_case_rows(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, None, None),
        (2, "c d e f", ""),
        (3, "", "wordless"),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, rows, "doc_id bigint, text string, source string"
    )
    mixed_df = mix_sources(
        docs_df, compute_sampling_rates(docs_df, word_count("text"), [1], total_share=3)
    )
    assert_rows_equal(mixed_df.select("doc_id", "text", "source"), rows[:4] * 3)
    assert mixed_df.columns == docs_df.columns
    assert_extra_columns_preserved(mixed_df)
