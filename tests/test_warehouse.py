import functools

import numpy as np
import pytest

from kilocast.plans.arima import arima_baseline_forecast
from kilocast.plans.lag_regression import lag_regression_evaluation
from kilocast.plans.warehouse import WarehouseRun, warehouse_forecast_run
from kilocast.sources.series import read_daily_feed
from kilocast.sources.tables import DAILY_DEMAND
from tests import brute_force as brute
from tests.support import assert_rows_equal

STAGES = [
    "export_csv",
    "load_tables",
    "build_lags",
    "fit_arima",
    "tune_linear",
    "predict",
]


def assert_valid_summary(summary, source):
    expected = []
    for zone, (times, values) in brute.feed_series(source).items():
        n = brute.history_length(times)
        mean = values[:n].mean() if n else None
        expected.append(
            (
                zone,
                n,
                len(values) - n,
                mean,
                max(n - 20, 0),
                n >= 30,
                100 <= n < len(values),
            )
        )
    assert_rows_equal(
        summary.selectExpr(
            *summary.columns[:5], "isnotnull(arima_prediction)", "isnotnull(mape)"
        ),
        expected,
    )
    assert np.nanmedian(summary.toPandas().mape) < 0.1


def test_a_whole_run_agrees_with_the_separate_jobs_on_the_same_series(
    spark, supplied, tmp_path
):
    summary = warehouse_forecast_run(spark, supplied)
    assert_valid_summary(summary, supplied)
    DAILY_DEMAND.append(read_daily_feed(spark, supplied), str(tmp_path))
    next_steps = (
        arima_baseline_forecast(spark, str(tmp_path))
        .select("zone_id", "prediction")
        .distinct()
        .collect()
    )
    assert_rows_equal(
        summary.where("eval_rows > 0").select("zone_id", "arima_prediction").dropna(),
        next_steps,
    )
    errors = (
        lag_regression_evaluation(spark, str(tmp_path))
        .select("zone_id", "mape")
        .distinct()
        .collect()
    )
    assert_rows_equal(summary.select("zone_id", "mape").dropna(), errors)


def test_a_restart_continues_after_the_last_finished_stage(
    spark, made_up, tmp_path, monkeypatch
):
    started = []

    def watched(stage):
        @functools.wraps(stage)
        def run(self):
            started.append(stage.__name__)
            stage(self)
            if stage.__name__ == "tune_linear" and started.count("tune_linear") == 1:
                raise InterruptedError

        return run

    for name in STAGES:
        monkeypatch.setattr(WarehouseRun, name, watched(getattr(WarehouseRun, name)))
    with pytest.raises(InterruptedError):
        warehouse_forecast_run(spark, made_up, output=str(tmp_path))
    summary = warehouse_forecast_run(spark, made_up, output=str(tmp_path))
    assert_valid_summary(summary, made_up)
    assert_rows_equal(
        warehouse_forecast_run(spark, made_up, output=str(tmp_path)), summary.toArrow()
    )
    assert sorted(started[:-2]) == sorted(STAGES[:-1]) and started[-2:] == STAGES[-2:]
