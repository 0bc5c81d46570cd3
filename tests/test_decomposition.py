import numpy as np
import pytest

from kilocast.operators.arima import decompose
from kilocast.sources.series import DAILY
from tests.made_up import day
from tests.support import create_dataframe

SCHEMA = "zone_id bigint, times date, value double"
WEEKLY_PATTERN = np.array([3.0, 1.0, 0.0, 2.0, 1.0, -3.0, -4.0])


def test_decomposition_plan_limits_window_and_sort_operators(spark, capsys):
    decompose(
        create_dataframe(spark, [(1, day(n), 1.0) for n in range(3)], SCHEMA), DAILY
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Window ") <= 6 and plan.count("- Sort ") <= 4


def test_decomposition_recovers_seasonality_spike_and_level_shift(spark):
    time = np.arange(140)
    effects = {
        "weekly": WEEKLY_PATTERN[time % 7],
        "spike": 35.0 * (time == 30),
        "level_shift": 14.0 * (time >= 90),
    }
    rows = [(1, day(n), value) for n, value in enumerate(70 + sum(effects.values()))]
    components = (
        decompose(create_dataframe(spark, rows[::-1], SCHEMA), DAILY)
        .toPandas()
        .sort_values("times")
    )
    for name, expected in {**effects, "yearly": 0, "trend": 70, "remainder": 0}.items():
        assert components[name].to_numpy() == pytest.approx(expected)


def test_off_grid_observation_uses_its_own_weekday_effect(spark):
    rows = [(1, day(n), 70 + WEEKLY_PATTERN[n % 7]) for n in [*range(0, 200, 2), 33]]
    components = (
        decompose(create_dataframe(spark, rows, SCHEMA), DAILY)
        .toPandas()
        .set_index("times")
    )
    assert list(components.index[~components.on_grid]) == [day(33)]
    assert (
        components.weekly[day(33)]
        == components.weekly[day(40)]
        != components.weekly[day(32)]
    )
    assert components.trend[day(33)] == components.trend[day(32)]
