"""Test the error bounds and invariants of jobs with approximate or randomly ordered results."""

import numpy as np

from kilocast.plans import audits, baselines, features
from kilocast.plans.audits_sql import EXACT_FEED_CARDINALITY_SQL
from kilocast.plans.baselines_sql import ERRORS_BY_HOUR_SQL
from kilocast.sources.tables import DAILY_DEMAND
from tests import brute_force as brute
from tests import made_up as tables
from tests.support import assert_rows_equal, write_input_file, run_sql, to_sorted_tuples


def test_cardinalities_are_within_five_percent(spark, source):
    exact_rows = to_sorted_tuples(run_sql(source, EXACT_FEED_CARDINALITY_SQL))
    for approx, exact in zip(
        to_sorted_tuples(audits.approx_feed_cardinality(spark, source)),
        exact_rows,
        strict=True,
    ):
        assert approx[:3] == exact[:3]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(approx[3:], exact[3:])
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    exact_rows = to_sorted_tuples(run_sql(source, ERRORS_BY_HOUR_SQL))
    for (*hour_and_count, p50, p90, p99), (hour, errors) in zip(
        to_sorted_tuples(baselines.approx_error_quantiles(spark, source)),
        exact_rows,
        strict=True,
    ):
        assert hour_and_count == [hour, len(errors)] and min(
            errors
        ) <= p50 <= p90 <= p99 <= max(errors)
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert np.mean(np.less(errors, estimate)) <= quantile + 0.005
            assert np.mean(np.less_equal(errors, estimate)) >= quantile - 0.005


def test_batches_are_reshuffled_each_epoch(spark, source):
    result = (
        features.shuffled_example_batches(spark, source).toPandas().sort_values("times")
    )
    label_dates = {
        zone: times[30:]
        for zone, (times, _) in brute.daily_series(source).items()
        if len(times) > 30
    }
    assert (
        set(result.zone_id) == set(label_dates)
        and (result.batch_id == (result["rank"] - 1) // 16).all()
    )
    correlations = []
    for zone, group in result.groupby("zone_id"):
        count, epochs = len(label_dates[zone]), [
            group[group.epoch == epoch] for epoch in (0, 1)
        ]
        for epoch in epochs:
            assert list(epoch.times) == label_dates[zone] and set(epoch.examples) == {
                count
            }
            assert sorted(epoch["rank"]) == list(range(1, count + 1))
        if count >= 100:
            correlations.append(
                np.corrcoef([np.arange(count), *(epoch["rank"] for epoch in epochs)])
                - np.eye(3)
            )
    assert np.abs(correlations).mean(axis=0).max() < 0.2


def test_batches_ignore_input_order_and_other_zones(spark, made_up, tmp_path):
    single_zone_source = write_input_file(
        tmp_path,
        DAILY_DEMAND,
        [row for row in tables.daily_demand()[::-1] if row[0] == tables.GAPPY],
    )
    expected_df = features.shuffled_example_batches(spark, made_up).where(
        f"zone_id = {tables.GAPPY}"
    )
    assert_rows_equal(
        features.shuffled_example_batches(spark, single_zone_source),
        expected_df.toArrow(),
    )
