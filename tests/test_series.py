"""Tests that positions, windows and splits give the expected results regardless of how a series is chunked."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilocast import session
from kilocast.operators import series, splits, windows
from kilocast.operators.selection import latest, mark_best
from kilocast.operators.series import Layout
from tests.support import assert_rows_equal, create_dataframe

UNCHUNKED_LAYOUT = Layout(("key",), "time")
CHUNKED_LAYOUT = replace(UNCHUNKED_LAYOUT, block="floor(time / 5)", chunk_rows=4)
SCHEMA = "key string, time int, value double"


@pytest.fixture(
    params=[UNCHUNKED_LAYOUT, CHUNKED_LAYOUT, replace(CHUNKED_LAYOUT, keys=())],
    ids=["plain", "chunked", "single"],
)
def layout(request):
    return request.param


@pytest.fixture
def six(spark):
    return create_dataframe(
        spark,
        [("a", 3 * n, value) for n, value in enumerate([10, 20, 40, 30, 50, 60])][::-1],
        SCHEMA,
    )


@pytest.fixture
def ragged(spark):
    """Return series of varying lengths, with gaps, nulls and negative times."""
    rng, rows = np.random.default_rng(1), []
    for length in (1, 2, 4, 5, 8, 13, 150):
        times = np.cumsum(rng.choice([1, 1, 1, 2, 17], length)) - 40
        rows += [
            (str(length), time, None if rng.random() < 0.04 else rng.normal())
            for time in times
        ]
    rows += [("a block ends with the chunk", time, 1.0) for time in range(1, 9)]
    return create_dataframe(spark, rows, SCHEMA).repartition(5)


def test_labelled_windows(six, layout):
    expected = [(0, [10, 20, 40], 30), (3, [20, 40, 30], 50), (6, [40, 30, 50], 60)]
    assert_rows_equal(
        windows.labelled_windows(six, layout, 3).select("first_time", "x", "value"),
        expected,
    )
    assert windows.labelled_windows(six, layout, 6).count() == 0


def test_sequence_and_scoring_windows(six, layout):
    channels = [[10], [20], [40], [30], [50], [60]]
    assert_rows_equal(
        windows.sequence_windows(six, layout, 5).select("x", "y"),
        [(channels[:-1], channels[1:])],
    )
    expected = [(12, [10, 20, 40, 30, 50], 15), (15, [20, 40, 30, 50, 60], None)]
    assert_rows_equal(
        windows.scoring_windows(six, layout, 5).select("time", "x", "next_time"),
        expected,
    )


def test_splits(six, layout):
    labels = (
        splits.split_at_index(1),
        splits.split_last_rows(2),
        splits.split_by_percent(70),
    )
    initials_df = series.with_position(six, layout).select(
        "pos", F.concat(*(label.substr(1, 1) for label in labels))
    )
    assert_rows_equal(
        initials_df, enumerate(["ttt", "vtt", "vtt", "vut", "vvv", "vvv"])
    )
    assert_rows_equal(
        splits.slice_rows(six, layout, 2, 5).select("pos", "value"),
        [(2, 40), (3, 30), (4, 50)],
    )


OPERATORS = {
    "lags longer than a chunk": partial(windows.with_lags, count=11),
    "scoring windows": partial(windows.scoring_windows, size=3),
    "far ahead": lambda df, layout: series.with_window_columns(
        df, layout, lambda window: {"later": F.lead("time", 9).over(window)}, after=9
    ),
    "positions": series.with_position,
    "filled": partial(windows.fill_with_means, columns=["value"]),
    "batches": partial(windows.shuffled_batches, epochs=2, batch_size=3, seed=1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_chunked_results_match_unchunked(ragged, name):
    assert_rows_equal(
        OPERATORS[name](ragged, CHUNKED_LAYOUT),
        OPERATORS[name](ragged, UNCHUNKED_LAYOUT).toArrow(),
    )


def test_chunk_mapping_over_broadcast_limit_falls_back_to_regular_join(
    ragged, monkeypatch
):
    monkeypatch.setattr(
        series, "broadcast_if_small", partial(session.broadcast_if_small, max_rows=3)
    )
    assert_rows_equal(
        windows.with_lags(ragged, CHUNKED_LAYOUT, 2),
        windows.with_lags(ragged, UNCHUNKED_LAYOUT, 2).toArrow(),
    )


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "id AS time", "double(id) AS value"
    )
    layout = replace(UNCHUNKED_LAYOUT, block="floor(time / 100)", chunk_rows=250)
    hot_pdf = (
        windows.labelled_windows(df, layout, 20)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    hot_pdf = hot_pdf[hot_pdf.key == -1]
    assert (hot_pdf.pos == hot_pdf.time // 3).all() and len(hot_pdf) == 19_980
    assert (
        np.stack(hot_pdf.x) == hot_pdf.time.to_numpy()[:, None] - np.arange(60, 0, -3)
    ).all()
    assert hot_pdf.task.value_counts(normalize=True).max() < 0.25


def test_oversized_block_is_not_replicated_to_every_chunk_it_spans(spark):
    revisions_df = spark.range(3000).selectExpr(
        "0 AS key", "if(id % 3 = 0, 1500, id) AS time", "double(id) AS value"
    )
    unchunked = replace(UNCHUNKED_LAYOUT, ties=("value",))
    chunked = replace(unchunked, block="time", chunk_rows=50)
    assert (
        series._copy_to_chunks(revisions_df, chunked, before=2, after=1).count()
        < 2 * 3000
    )
    assert_rows_equal(
        windows.scoring_windows(revisions_df, chunked, 3),
        windows.scoring_windows(revisions_df, unchunked, 3).toArrow(),
    )


def test_revisions_with_same_timestamp_are_split_into_chunks(spark):
    tiebreakers = "nullif(id % 7, 0) AS version", "double(id) AS value"
    revisions_df = spark.range(9000).selectExpr(
        "id % 2 AS key", "if(id % 3 = 0, id, 1500) AS time", *tiebreakers
    )
    unchunked = replace(UNCHUNKED_LAYOUT, ties=("version", "value"))
    chunked = replace(unchunked, block="floor(time / 10)", chunk_rows=20)
    chunks = (
        series._copy_to_chunks(revisions_df, chunked, before=2, after=1)
        .where("_owned")
        .groupBy("key", "_chunk")
    )
    assert (
        max(row["count"] for row in chunks.count().collect())
        <= (series.CROWDED_CHUNKS + 1) * 20
    )
    assert_rows_equal(
        windows.scoring_windows(revisions_df, chunked, 3),
        windows.scoring_windows(revisions_df, unchunked, 3).toArrow(),
    )


def test_unsplittable_block_of_duplicate_rows_gets_positions(spark):
    duplicates_df = create_dataframe(spark, [("a", 1, 1.0)] * 40, SCHEMA)
    assert_rows_equal(
        series.with_position(duplicates_df, CHUNKED_LAYOUT).select("pos", "length"),
        [(pos, 40) for pos in range(40)],
    )


def test_salting_by_size_joins_every_row_once(spark, ragged):
    models_df = create_dataframe(
        spark,
        [("150", 150), ("13", 2), ("8", None), ("5", 0), ("absent", 99)],
        "key string, examples int",
    )
    for how in ("inner", "left"):
        expected = ragged.join(models_df, "key", how).toArrow()
        assert_rows_equal(
            series.join_series(ragged, models_df, CHUNKED_LAYOUT, how, size="examples"),
            expected,
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_by_scan_joins_every_row_once_despite_inaccurate_counts(
    spark, ragged, how
):
    models_df = create_dataframe(
        spark,
        [("150", 1), ("150", 2), ("13", None), ("absent", 3)],
        "key string, model int",
    )
    expected = ragged.join(models_df, "key", how).toArrow()
    for scan_df in (ragged, ragged.union(ragged), ragged.limit(0)):
        assert_rows_equal(
            series.join_series(ragged, models_df, CHUNKED_LAYOUT, how, scan=scan_df),
            expected,
        )


def test_whole_series_windows_reject_unbounded_series(spark):
    with pytest.raises(ValueError, match="calendar"):
        CHUNKED_LAYOUT.whole()


def test_zero_window_size_is_rejected(six):
    for operator in (
        windows.labelled_windows,
        windows.scoring_windows,
        windows.with_lags,
    ):
        with pytest.raises(ValueError, match="at least one row"):
            operator(six, UNCHUNKED_LAYOUT, 0)


def test_packed_runs_contain_every_example_once(ragged):
    positioned_df = series.with_position(ragged.dropna(), UNCHUNKED_LAYOUT)
    runs = windows.pack_example_runs(
        positioned_df, UNCHUNKED_LAYOUT, 4, examples_per_run=3
    ).collect()
    unpacked = [
        (row.key, row.run_times[end], row.run[end - 4 : end], row.run[end])
        for row in runs
        for end in range(4, len(row.run))
    ]
    expected_df = windows.labelled_windows(ragged.dropna(), UNCHUNKED_LAYOUT, 4).select(
        "key", "time", "x", "value"
    )
    assert_rows_equal(expected_df, unpacked)


def test_latest_breaks_ties_by_secondary_sort_column(spark):
    df = create_dataframe(
        spark,
        [("a", 1, 9.0), ("a", 2, 1.0), ("a", 2, 3.0), ("a", 2, None), ("b", 0, None)],
        SCHEMA,
    )
    latest_df = latest(df, ["key"], ["time", "value"], F.count("*").alias("n"))
    assert_rows_equal(latest_df, [("a", 2, 3.0, 4), ("b", 0, None, 1)])


def test_mark_best_selects_first_candidate_within_tolerance(spark):
    df = create_dataframe(
        spark,
        [("a", 1, 5.2), ("a", 2, 5.05), ("a", 3, 5.0), ("b", 1, None), ("b", 2, 7.0)],
        SCHEMA,
    )
    best_df = mark_best(df, ["key"], "value", ["time"], tolerance=0.1).where("best")
    assert_rows_equal(best_df.select("key", "time"), [("a", 2), ("b", 2)])
