import numpy as np

from kilocast.operators.arima import decompose, fit_auto_arima
from kilocast.operators.stationarity import KPSS_CRITICAL_VALUE, with_differencing_order
from kilocast.sources.series import DAILY
from tests.made_up import day
from tests.support import assert_rows_equal, create_dataframe


def kpss(values: np.ndarray) -> float:
    if len(set(values)) < 2:
        return 0.0
    n = len(values)
    deviations = values - values.mean()
    max_lag = int(3 * np.sqrt(n) / 13)
    covariances = sum(
        (1 - lag / (max_lag + 1)) * deviations[lag:] @ deviations[:-lag]
        for lag in range(1, max_lag + 1)
    )
    return np.sum(deviations.cumsum() ** 2) / (
        n * (deviations @ deviations + 2 * covariances)
    )


def test_single_pass_kpss_matches_reference_formula(spark):
    noise = np.random.default_rng(1).normal(size=400)
    series = [
        noise,
        noise.cumsum(),
        noise.cumsum().cumsum(),
        np.ones(40),
        np.arange(40.0),
        noise[:2],
        noise[:1],
    ]
    expected = []
    for key, values in enumerate(series):
        kpss_level = kpss(values)
        kpss_diff = kpss(np.diff(values))
        expected.append(
            (
                key,
                kpss_level,
                kpss_diff,
                (
                    0
                    if kpss_level <= KPSS_CRITICAL_VALUE
                    else 1 if kpss_diff <= KPSS_CRITICAL_VALUE else 2
                ),
            )
        )
    result_df = with_differencing_order(
        create_dataframe(spark, enumerate(series), "key int, z array<double>"), "z"
    )
    assert_rows_equal(result_df.select("key", "kpss_level", "kpss_diff", "d"), expected)
    assert {d for *_, d in expected} == {0, 1, 2}


def test_arima_order_selection_adds_no_window_to_decomposition_plan(spark, capsys):
    df = create_dataframe(
        spark,
        [(1, day(n), 1.0) for n in range(3)],
        "zone_id bigint, times date, value double",
    )
    components_df = decompose(df, DAILY)
    window_counts = []
    for step_df in (components_df, fit_auto_arima(components_df, DAILY)):
        step_df.explain()
        window_counts.append(capsys.readouterr().out.count("- Window "))
    assert window_counts[1] <= window_counts[0]
