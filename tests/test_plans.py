"""Tests for the physical plan properties that determine how jobs scale."""

import re
from datetime import date

import pytest

from kilocast.cli import discover_jobs
from kilocast.operators.arima import decompose
from kilocast.operators.series import with_position
from kilocast.sources.csv_files import read_files, read_lines
from kilocast.sources.series import DAILY, read_daily
from tests.support import assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("trend_season_features", 0),
        ("approx_feed_cardinality", 1),
        ("windows_to_sequence", 1),
        ("plan_error_metrics", 2),
        ("baseline_comparison", 2),
        ("time_split_labels", 2),
        ("regular_grid_fill", 2),
        ("seasonal_decomposition", 2),
        ("differencing_order_selection", 2),
        ("shuffled_example_batches", 2),
    ],
)
def test_feature_jobs_stay_in_jvm_and_reuse_partitioning(
    spark, made_up, plan_of, name, shuffles
):
    plan = plan_of(discover_jobs()[name](spark, made_up))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Join|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["lag_imputation", "arima_interval_backtest", "monthly_refit_backtest"]
)
def test_fit_and_predict_share_one_scan(spark, made_up, plan_of, name):
    result_df = discover_jobs()[name](spark, made_up)
    result_df.collect()
    final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_auto_arima_shuffles_by_series_once(spark, made_up, plan_of):
    after_fitting, before_fitting = plan_of(
        discover_jobs()["arima_model_report"](spark, made_up)
    ).split("ArrowEvalPython")
    assert (before_fitting.count("Exchange"), after_fitting.count("Exchange")) == (2, 0)


def test_duplicates_are_aggregated_before_shuffle_and_scans_are_pruned(
    spark, made_up, plan_of
):
    plan = plan_of(discover_jobs()["resample_daily"](spark, made_up))
    assert re.search(r"Exchange hashpartitioning\(ts.*\n.*partial_max", plan)
    assert "IsNotNull(dem)" in plan and "feed_day" not in plan


@pytest.mark.parametrize(
    "name", ["intraday_lag_matrix", "intraday_feature_table", "windows_unlabelled"]
)
def test_unbounded_series_are_windowed_by_chunk(spark, made_up, plan_of, name):
    windows = re.findall(r"Window .*", plan_of(discover_jobs()[name](spark, made_up)))
    assert windows and all("_chunk" in window for window in windows)


def test_date_range_is_pushed_down_and_filters_result(spark, made_up, plan_of):
    day = date(2019, 3, 31)
    for name, time_col in (
        ("resample_daily", "times"),
        ("resample_hourly", "hour_start"),
    ):
        filtered_df = discover_jobs()[name](spark, made_up, first_day=day, last_day=day)
        assert "GreaterThanOrEqual(ts,2019-03-31 00:00)" in plan_of(filtered_df)
        assert_rows_equal(
            filtered_df,
            discover_jobs()[name](spark, made_up)
            .filter(f"date({time_col}) = '{day}'")
            .toArrow(),
        )


def test_decomposition_computes_seasonal_phase_only_for_series_that_need_it(
    spark, made_up, plan_of
):
    plan = plan_of(decompose(read_daily(spark, made_up), DAILY))
    assert plan.count("dayofweek(") == plan.count("THEN dayofweek(") > 0


def test_csv_line_is_split_into_fields_once(spark, made_up, plan_of):
    assert (
        plan_of(read_lines(read_files(spark, made_up), single_precision=True)).count(
            "split(line"
        )
        == 1
    )
