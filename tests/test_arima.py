from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilocast.operators import arima, arma
from kilocast.operators.arma import fit_series_batch
from kilocast.operators.series import repartition_series
from kilocast.plans import arima as jobs
from kilocast.sources.models import ModelStore
from kilocast.sources.series import DAILY
from kilocast.sources.tables import DAILY_DEMAND
from tests import brute_force as brute
from tests import made_up as zones
from tests.made_up import day, generate_demand_curve
from tests.support import assert_rows_equal, write_input_file, create_dataframe

Z_SCORE_40_PERCENT_INTERVAL = 0.5244005127


def simulate_arma(
    seed: int, ar: list[float], ma: list[float], length: int
) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=length)
    z = np.zeros(length)
    for t in range(5, length):
        z[t] = (
            0.3
            + shocks[t]
            + np.dot(ar, z[t - len(ar) : t][::-1])
            + np.dot(ma, shocks[t - len(ma) : t][::-1])
        )
    return z


@pytest.mark.parametrize(
    ("ar", "ma"), [([0.6], []), ([], [0.5, -0.3]), ([0.7, -0.2], [0.4])]
)
def test_fit_recovers_known_coefficients(ar, ma):
    [fit] = fit_series_batch([simulate_arma(1, ar, ma, 20_000)], len(ar), len(ma), True)
    assert [fit["drift"], *fit["ar"], *fit["ma"], fit["variance"]] == pytest.approx(
        [0.3, *ar, *ma, 1], abs=0.03
    )


def test_batch_fits_match_individual_fits():
    series = [
        simulate_arma(seed, [0.5], [0.4], length)
        for seed, length in enumerate([300, 411, 260])
    ]
    for values, batch_fit in zip(series, fit_series_batch(series, 2, 2, True)):
        [single_fit] = fit_series_batch([values], 2, 2, True)
        assert np.hstack(list(batch_fit.values())) == pytest.approx(
            np.hstack(list(single_fit.values())), abs=1e-8
        )
        residuals = brute.arma_residuals(
            values, single_fit["drift"], single_fit["ar"], single_fit["ma"]
        )
        assert single_fit["shocks"] == pytest.approx(residuals[:-3:-1])


def test_candidate_report(spark, source):
    diffs_by_zone = {
        zone: np.diff(values)
        for zone, (_, values) in brute.daily_series(source).items()
    }
    report = jobs.arima_candidate_report(spark, source).toPandas()
    assert set(report.zone_id) == {
        zone for zone, z in diffs_by_zone.items() if len(z) >= 59 and np.ptp(z) > 0
    }
    improved = []
    for zone, candidates in report.groupby("zone_id"):
        z = diffs_by_zone[zone]
        assert sorted(zip(candidates.p, candidates.q)) == [
            (p, q) for p in range(6) for q in range(6 - p)
        ]
        assert (
            list(candidates.sort_values(["aic", "p", "q"]).chosen)
            == [True] + [False] * 20
        )
        for row in candidates.itertuples():
            assert (len(row.ar), len(row.ma), row.n) == (row.p, row.q, len(z) - 5)
            residuals = brute.arma_residuals(z, row.drift, row.ar, row.ma)
            assert row.variance == pytest.approx(np.mean(residuals**2), rel=1e-8)
            log_lik = -row.n / 2 * (np.log(2 * np.pi * max(row.variance, 1e-18)) + 1)
            assert (row.log_likelihood, row.aic) == pytest.approx(
                (log_lik, 2 * (row.p + row.q + 2 - log_lik))
            )
            design = brute.add_intercept(
                brute.sliding_windows(z[:-1], 5)[:, 5 - row.p :]
            )
            ols_mse = np.mean((z[5:] - design @ np.linalg.lstsq(design, z[5:])[0]) ** 2)
            assert row.variance <= ols_mse * (1 + 1e-9)
            improved += [row.variance < ols_mse * (1 - 1e-6)] if row.q else []
    assert np.mean(improved) > 0.9


def fit_seven_lags(values: np.ndarray) -> tuple[np.ndarray, float] | None:
    x, y = brute.examples(np.diff(values), 7)
    solution = brute.least_squares(x, y) if len(values) >= 60 else None
    return (
        None
        if solution is None
        else (solution, np.mean((brute.add_intercept(x) @ solution - y) ** 2))
    )


def test_horizon_forecast(spark, source):
    expected = []
    for zone, (times, values) in brute.daily_series(source).items():
        if fit := fit_seven_lags(values):
            (drift, *weights), variance = fit
            diffs = list(np.diff(values))
            response = [0.0] * 6 + [1.0]
            for step in range(1, 15):
                diffs.append(drift + np.dot(weights, diffs[-7:]))
                level = values[-1] + sum(diffs[-step:])
                stderr = np.sqrt(variance * np.sum(np.cumsum(response) ** 2))
                bounds = (
                    level - Z_SCORE_40_PERCENT_INTERVAL * stderr,
                    level + Z_SCORE_40_PERCENT_INTERVAL * stderr,
                )
                expected.append((zone, step, times[-1], level, stderr, *bounds))
                response.append(np.dot(weights, response[-7:]))
    assert_rows_equal(jobs.arima_horizon_forecast(spark, source), expected)


def test_interval_backtest(spark, source):
    expected = []
    for zone, (times, values) in brute.daily_series(source).items():
        n = brute.history_length(times)
        if n < len(values) and (fit := fit_seven_lags(values[:n])):
            x, y = brute.examples(np.diff(values[n - 8 :]), 7)
            errors = np.abs(brute.add_intercept(x) @ fit[0] - y)
            half_width = Z_SCORE_40_PERCENT_INTERVAL * np.sqrt(fit[1])
            expected.append(
                (
                    zone,
                    len(errors),
                    errors.mean(),
                    half_width,
                    np.sum(errors <= half_width),
                )
            )
    assert_rows_equal(jobs.arima_interval_backtest(spark, source), expected)


@pytest.mark.parametrize("d", [0, 1, 2])
def test_forecast_matches_integrated_arma_recursion(spark, d):
    ar = [0.5, -0.2]
    ma = [0.4, 0.1]
    shocks = [0.3, -0.6]
    history = np.array([3.0, 1.0, 4.0, 1.5, 9.0])

    def simulate_forecast(first_shock: float) -> np.ndarray:
        z = list(np.diff(history, d))
        residuals = shocks[::-1]
        for shock in (first_shock, 0.0, 0.0, 0.0):
            z.append(
                0.1 + shock + np.dot(ar, z[:-3:-1]) + np.dot(ma, residuals[:-3:-1])
            )
            residuals = [*residuals, shock]
        forecast = np.array(z[-4:])
        for order in reversed(range(d)):
            forecast = np.diff(history, order)[-1] + np.cumsum(forecast)
        return forecast

    array_fields = ", ".join(
        f"{name} array<double>" for name in ("ar", "ma", "shocks", "recent")
    )
    schema = f"d int, drift double, variance double, {array_fields}"
    model_df = create_dataframe(
        spark, [(d, 0.1, 4.0, ar, ma, shocks, history[::-1])], schema
    )
    stderr = 2 * np.sqrt(
        np.cumsum((simulate_forecast(1.0) - simulate_forecast(0.0)) ** 2)
    )
    assert_rows_equal(
        arima.forecast(model_df, 4).select("step", "prediction", "stderr"),
        zip([1, 2, 3, 4], simulate_forecast(0.0), stderr),
    )


def test_baseline_forecast(spark, source, tmp_path):
    result = jobs.arima_baseline_forecast(
        spark, source, output=str(tmp_path)
    ).toPandas()
    expected, errors = [], []
    for zone, (times, values) in brute.daily_series(source).items():
        n = brute.history_length(times)
        if 30 <= n < len(times):
            target_date = times[n - 1] + timedelta(
                int(np.bincount([gap.days for gap in np.diff(times[:n])]).argmax())
            )
            expected += [
                (zone, time, value, target_date)
                for time, value in zip(times[n:], values[n:])
            ]
            [prediction] = set(result[result.zone_id == zone].prediction)
            assert np.ptp(values[:n]) > 0 or prediction == values[0]
            errors += (
                [np.abs([prediction, values[:n].mean()] - values[n])]
                if times[n] == target_date
                else []
            )
    assert_rows_equal(
        result[["zone_id", "times", "actual", "forecast_date"]].itertuples(index=False),
        expected,
    )
    assert result.eval("lower <= prediction <= upper and d <= 2 and p + q <= 5").all()
    model_mae, mean_baseline_mae = np.mean(errors, axis=0)
    assert model_mae < mean_baseline_mae

    store = ModelStore(spark, str(tmp_path))
    assert {"step_days", "p", "d", "q", "variance", "aic"} <= set(
        store.load("arima").columns
    )
    components = store.load("arima_components").toPandas()
    assert components[list(jobs.COMPONENTS)].sum(axis=1).to_numpy() == pytest.approx(
        components.value.to_numpy()
    )


def test_irregular_series_are_forecast_one_step_after_last_date(spark, tmp_path):
    gaps_by_case = {
        "ends off its weekly grid": [7] * 40 + [3],
        "has three grid dates": [900, 900, *range(1, 29)],
    }
    rows, expected = [], []
    for zone, gaps in enumerate(gaps_by_case.values()):
        days = 365 - sum(gaps) + np.cumsum([0, *gaps])
        rows += [(zone, day(n), 5e5 + 1e4 * np.sin(n)) for n in [*days, 370]]
        expected.append((zone, day(365 + gaps[0]), True))
    result = jobs.arima_baseline_forecast(
        spark, write_input_file(tmp_path, DAILY_DEMAND, rows)
    )
    assert_rows_equal(
        result.selectExpr(
            "zone_id", "forecast_date", "prediction BETWEEN 0.45 AND 0.55"
        ),
        expected,
    )


def test_model_report_includes_detected_frequency_and_seasonality(spark, made_up):
    report = jobs.arima_model_report(spark, made_up, all_candidates=True).toPandas()
    assert (report.groupby("zone_id").size() == 21).all()
    best_models = report[report.chosen].set_index("zone_id")
    assert best_models.aic.to_dict() == report.groupby("zone_id").aic.min().to_dict()
    assert {
        zone: (row.step_days, row.has_weekly_season)
        for zone, row in best_models.iterrows()
    } == {
        zones.ORDINARY: (1, True),
        zones.GAPPY: (1, True),
        zones.PERIODIC: (1, True),
        zones.CONSTANT: (1, False),
        zones.WEEKLY: (7, False),
    }


def test_holdout_report_aggregates_metrics_by_forecast_step(spark, made_up):
    forecasts = (
        jobs.arima_baseline_forecast(spark, made_up, horizon=14)
        .where("times = forecast_date")
        .toPandas()
    )
    series = brute.daily_series(made_up)
    metrics_by_step = {}
    for row in forecasts.itertuples():
        times, values = series[row.zone_id]
        last_train_idx = brute.history_length(times) - 1
        step = (row.times - times[last_train_idx]).days // (
            7 if row.zone_id == zones.WEEKLY else 1
        )
        errors = abs(row.actual - row.prediction), abs(
            row.actual - values[last_train_idx]
        )
        metrics_by_step.setdefault(step, []).append(
            (*errors, row.lower <= row.actual <= row.upper)
        )
    report = jobs.arima_holdout_report(spark, made_up).toArrow()
    assert_rows_equal(
        report,
        [
            (step, len(rows), *np.mean(rows, axis=0))
            for step, rows in metrics_by_step.items()
        ],
    )
    assert np.mean(report["mae"]) < np.mean(report["naive_mae"])


def test_components_recover_injected_effects(spark, tmp_path):
    time = np.arange(1500)
    noise = np.random.default_rng(5).normal(0, 8e3, 1500)
    series = {
        1: generate_demand_curve(1, 414)
        + 4e5 * (time[:414] == 100)
        - 1.5e5 * (time[:414] >= 250),
        2: 6e5 + noise[:414],
        3: 6e5 + 1e5 * np.cos(2 * np.pi * time / 365.25) + noise,
    }
    rows = [
        (zone, day(n), value)
        for zone, values in series.items()
        for n, value in enumerate(values[:-14])
        if n != 50
    ]
    components = jobs.arima_model_components(
        spark, write_input_file(tmp_path, DAILY_DEMAND, rows)
    ).toPandas()
    assert components[list(jobs.COMPONENTS)].sum(axis=1).to_numpy() == pytest.approx(
        components.value.to_numpy()
    )
    anomalous, noise_only, yearly = (
        group.sort_values("times", ignore_index=True)
        for _, group in components.groupby("zone_id")
    )

    assert (
        list(anomalous.role)
        == ["history"] * 50 + ["filled"] + ["history"] * 349 + ["forecast"] * 14
    )
    assert list(anomalous.index[anomalous.spike != 0]) == [100]
    assert list(anomalous.index[anomalous.level_shift.diff().abs() > 0]) == [250]
    effect_sizes = (
        anomalous.spike[100],
        anomalous.level_shift[413],
        np.ptp(anomalous.weekly),
    )
    assert effect_sizes == pytest.approx((0.4, -0.15, 0.09), abs=0.02)
    assert not noise_only[["weekly", "yearly", "spike", "level_shift"]].to_numpy().any()
    assert np.ptp(yearly.yearly) == pytest.approx(0.2, abs=0.02)
    for group, values in zip((anomalous, noise_only, yearly), series.values()):
        assert np.abs(group.value[-14:] - values[-14:] / 1e6).mean() < 0.015


def test_components_cover_off_grid_observations_and_short_series(spark, tmp_path):
    days = {
        1: [*range(0, 287, 7), 283],
        2: [*range(0, 287, 7), *range(281, 311)],
        3: [0, *range(3, 290, 7)],
        4: [0, 5],
    }
    rows = [
        (zone, day(n), generate_demand_curve(zone)[n])
        for zone, zone_days in days.items()
        for n in zone_days
    ]
    components = jobs.arima_model_components(
        spark, write_input_file(tmp_path, DAILY_DEMAND, rows), horizon=1
    ).toPandas()
    assert components[list(jobs.COMPONENTS)].sum(
        axis=1, skipna=False
    ).to_numpy() == pytest.approx(components.value.to_numpy())
    observed = components.query("role != 'forecast'")[["zone_id", "times", "value"]]
    assert_rows_equal(
        observed.itertuples(index=False),
        [(zone, time, kwh / 1e6) for zone, time, kwh in rows],
    )
    assert {
        zone: group.role.value_counts().to_dict()
        for zone, group in components.groupby("zone_id")
    } == {
        1: {"history": 41, "off_grid": 1, "forecast": 1},
        2: {"history": 45, "off_grid": 26, "forecast": 1},
        3: {"history": 41, "off_grid": 1, "forecast": 1},
        4: {"too_short": 2},
    }
    assert list(
        components.query("role == 'forecast'").sort_values("zone_id").times
    ) == [day(290), day(317), day(290)]


def test_short_series_is_not_padded_and_reports_skipped_orders(spark):
    series_df = create_dataframe(
        spark,
        [(1, [1.0, 2.0, 6.0]), (2, np.sin(np.arange(13.0)))],
        "id int, z array<double>",
    )
    short_row, long_row = (
        arima.with_candidate_fits(series_df, "z", F.lit(True)).orderBy("id").collect()
    )
    assert (short_row.skipped_orders, long_row.skipped_orders) == (20, 15)
    assert (
        short_row.fits[0].n,
        short_row.fits[0].drift,
        short_row.fits[0].variance,
    ) == pytest.approx((3, 3, 14 / 3))


def test_optimizer_converges_and_flags_fits_that_hit_max_iterations(
    supplied, monkeypatch
):
    diffs = [
        np.diff(values)
        for _, values in brute.daily_series(supplied).values()
        if len(values) > 60
    ]
    with np.errstate(all="ignore"):
        assert all(
            fit["converged"]
            for p in range(5)
            for fit in fit_series_batch(diffs, p, 5 - p, True)
        )
        monkeypatch.setattr(arma, "MAX_ITERATIONS", 2)
        assert not all(fit["converged"] for fit in fit_series_batch(diffs, 2, 3, True))


def test_multiyear_report_includes_seasonal_and_nonseasonal_series(spark, supplied):
    report = jobs.multiyear_season_report(spark, supplied).toPandas()
    assert report.converged.all() and report.zone_id.is_unique
    assert (
        set(report.has_yearly_season) == set(report.has_weekly_season) == {True, False}
    )


@pytest.mark.parametrize("length", [16, 48, 1936])
@pytest.mark.parametrize(
    "ma", [[-0.999], [0.5, -0.3], [-1.9, 0.9025], [0.1, 0.2, -0.3, 0.1, -0.6]]
)
def test_blockwise_ma_inversion_matches_elementwise_recursion(ma, length):
    signals = np.random.default_rng(0).normal(size=(2, 3, length))
    expected = signals.copy()
    for t in range(length):
        for lag, weight in enumerate(ma[:t], 1):
            expected[0, :, t] -= weight * expected[0, :, t - lag]
    assert arma._invert_ma(signals, np.array([ma, np.zeros(len(ma))])) == pytest.approx(
        expected, abs=1e-9
    )


def test_optimizer_shares_one_filtered_signal_across_ma_terms(monkeypatch):
    signal_counts, invert_ma = [], arma._invert_ma
    monkeypatch.setattr(
        arma,
        "_invert_ma",
        lambda signals, ma: signal_counts.append(len(signals[0]))
        or invert_ma(signals, ma),
    )
    [fit] = fit_series_batch([simulate_arma(1, [], [0.5, -0.3], 1500)], 0, 5, True)
    assert fit["converged"] and max(signal_counts) == 2


def test_partition_count_is_multiple_of_core_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "kilocast.operators.series.task_count", lambda df: 3 * cores - 1
    )
    assert (
        repartition_series(
            spark.range(100).toDF("zone_id"), DAILY
        ).rdd.getNumPartitions()
        == 2 * cores
    )


def test_ma_orders_share_one_initial_ar_fit(monkeypatch):
    series = [
        simulate_arma(seed, [0.5], [0.4], length)
        for seed, length in enumerate([300, 411])
    ]
    separate_fits = [
        fit for q in range(4) for fit in fit_series_batch(series, 2, q, True)
    ]
    batch_sizes, pinv = [], np.linalg.pinv
    monkeypatch.setattr(
        np.linalg,
        "pinv",
        lambda design, rcond: batch_sizes.append(len(design)) or pinv(design, rcond),
    )
    assert fit_series_batch(
        series, 2, range(4), True
    ) == separate_fits and batch_sizes == [2]


def test_large_batch_is_filtered_in_chunks_without_changing_fits(monkeypatch):
    series = [simulate_arma(seed, [0.5], [0.4], 1000 - seed) for seed in range(7)]
    small_batch_fits = [
        np.hstack(list(fit.values())) for fit in fit_series_batch(series, 1, 2, True)
    ]
    chunk_sizes, invert_ma = [], arma._invert_ma
    monkeypatch.setattr(
        arma,
        "_invert_ma",
        lambda signals, ma: chunk_sizes.append(signals[:, 0].size)
        or invert_ma(signals, ma),
    )
    large_batch_fits = [
        np.hstack(list(fit.values()))
        for fit in fit_series_batch(series * 30, 1, 2, True)
    ]
    assert (
        np.array(large_batch_fits)
        == pytest.approx(np.array(small_batch_fits * 30), abs=1e-8)
        and max(chunk_sizes) <= 2**16
    )
