"""Tests that streaming jobs match the reference SQL despite out-of-order input and mid-batch failures."""

import math
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kilocast.sources.models import ModelStore
from kilocast.sources.stored import StoredTable
from kilocast.sources.tables import (
    DAILY_DEMAND,
    DAILY_PAYLOADS,
    INTRADAY_ACTUALS,
    INTRADAY_PLAN,
    SAVED_NETWORKS,
)
from kilocast.streaming import feeds, forecasts, monitors, runner
from tests import brute_force as brute
from tests import made_up as tables
from tests.support import assert_rows_equal, write_input_file, run_sql, get_job_sql


@contextmanager
def stopping_after_the_next_write(writes: int = 1):
    original_append = StoredTable.append
    completed_writes = []

    def append_then_fail(table, df):
        completed_writes.append(original_append(table, df))
        if len(completed_writes) == writes:
            raise RuntimeError("stopped by the test")
        return table

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "append", append_then_fail)
        yield


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (feeds.stream_daily_feed_upsert, [DAILY_PAYLOADS]),
        (feeds.stream_actuals_dedup, [INTRADAY_ACTUALS]),
        (feeds.stream_feed_join, [INTRADAY_PLAN, INTRADAY_ACTUALS]),
        (monitors.stream_daily_totals, [INTRADAY_ACTUALS]),
        (monitors.stream_error_monitor, [INTRADAY_PLAN, INTRADAY_ACTUALS]),
        (forecasts.stream_next_day_forecast, [DAILY_DEMAND]),
        (forecasts.stream_one_lag_refit, [DAILY_DEMAND]),
    ],
)
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    spark, made_up, tmp_path, monkeypatch, job, inputs
):
    monkeypatch.setattr(runner, "MAX_COMMITS", 2)
    source = write_input_file(
        tmp_path / "source", SAVED_NETWORKS, tables.saved_networks()
    )
    output = str(tmp_path / "output")

    def write_input_part(part: int) -> None:
        for table in inputs:
            arrow_table = pq.read_table(table.location(made_up))
            write_input_file(
                Path(source),
                table,
                arrow_table.take(np.arange(part, arrow_table.num_rows, 3)),
            )

    write_input_part(1)
    job(spark, source, output=output)
    write_input_part(2)
    write_input_part(0)
    with stopping_after_the_next_write():
        job(spark, source, output=output, files_per_batch=1)
    assert_rows_equal(
        job(spark, source, output=output, files_per_batch=1),
        run_sql(made_up, get_job_sql(job)),
    )


def test_online_refit_forecasts_every_value_and_outperforms_saved_network(
    spark, source
):
    result_pdf = forecasts.stream_dense_online_refit(spark, source).toPandas()
    layers = brute.load_saved_network(source, "dense")["layers"]
    expected = []
    for zone, (times, values) in brute.daily_series(source).items():
        x, y = brute.examples(values, 30)
        expected += [
            (zone, *row) for row in zip(times[30:], y, brute.network_output(layers, x))
        ]
    assert_rows_equal(
        result_pdf[["zone_id", "times", "actual", "saved_prediction"]].itertuples(
            index=False
        ),
        expected,
    )
    assert result_pdf.sort_values("times").epochs_trained.is_monotonic_increasing
    assert (
        result_pdf.query("epochs_trained == 0")
        .eval("abs(prediction - saved_prediction) < 1e-12")
        .all()
    )
    assert (
        result_pdf.eval("abs(actual - prediction)").mean()
        < result_pdf.eval("abs(actual - saved_prediction)").mean()
    )


def test_online_refit_forecasts_before_training_and_trains_exactly_once(
    spark, tmp_path
):
    rows = [
        (1, tables.day(n), value)
        for n, value in enumerate(tables.generate_demand_curve(1, 91))
    ]
    results = {}
    modified_batch = [*rows[70:90], (1, tables.day(90), 0.0)]
    for scenario, next_batch in (
        ("straight", rows[70:]),
        ("stopped", rows[70:]),
        ("changed", modified_batch),
    ):
        source = write_input_file(
            tmp_path / scenario, SAVED_NETWORKS, tables.saved_networks()
        )
        write_input_file(tmp_path / scenario, DAILY_DEMAND, rows[:70])
        forecasts.stream_dense_online_refit(spark, source, output=source)
        write_input_file(tmp_path / scenario, DAILY_DEMAND, rows[60:70] + next_batch)
        if scenario == "stopped":
            with stopping_after_the_next_write(writes=3):
                forecasts.stream_dense_online_refit(spark, source, output=source)
        result_df = forecasts.stream_dense_online_refit(spark, source, output=source)
        predictions = result_df.select(
            "times", "prediction", "epochs_trained"
        ).toArrow()
        network = ModelStore(spark, f"{source}/stream_dense_online_refit").load_network(
            "dense_online"
        )
        results[scenario] = predictions, network.parameters

    for scenario in ("stopped", "changed"):
        assert_rows_equal(results[scenario][0], results["straight"][0], tolerance=1e-12)
    assert np.array_equal(results["stopped"][1], results["straight"][1])
    assert not np.array_equal(results["changed"][1], results["straight"][1])


def test_online_refit_forecasts_late_rows_and_newly_complete_windows(spark, tmp_path):
    rows = [
        (1, tables.day(n), value)
        for n, value in enumerate(tables.generate_demand_curve(1, 330))
    ]
    source = write_input_file(tmp_path, SAVED_NETWORKS, tables.saved_networks())
    layers = brute.load_saved_network(source, "dense")["layers"]
    received = set()
    expected = {}
    for batch in (
        rows[50:150] + rows[151:300],
        rows[:5] + rows[300:],
        [rows[150]],
        rows[:2],
    ):
        write_input_file(tmp_path, DAILY_DEMAND, batch)
        result_df = forecasts.stream_dense_online_refit(spark, source, output=source)
        received |= set(batch)
        _, times, demands = zip(*sorted(received))
        predictions = brute.network_output(
            layers, brute.examples(np.array(demands) / 1e6, 30)[0]
        )
        expected = dict(zip(times[30:], predictions)) | expected
    assert_rows_equal(result_df.select("times", "saved_prediction"), expected.items())


@pytest.mark.parametrize("months", [4, 36])
def test_refit_interval_is_independent_of_backlog_size(spark, tmp_path, months):
    write_input_file(tmp_path, SAVED_NETWORKS, tables.saved_networks())
    rows = [
        (1, tables.day(n), value)
        for n, value in enumerate(tables.generate_demand_curve(1, 30 * months))
    ]
    result_df = forecasts.stream_dense_online_refit(
        spark, write_input_file(tmp_path, DAILY_DEMAND, rows), refit_months=3
    )
    quarters, versions = zip(
        *result_df.selectExpr("trunc(times, 'quarter')", "epochs_trained")
        .distinct()
        .collect()
    )
    assert (
        len(quarters)
        == len(set(quarters))
        == len(set(versions))
        == math.ceil(months / 3)
    )


def test_newer_network_rescores_zones_without_new_data(spark, tmp_path):
    for zone, network in enumerate(tables.saved_networks()[:2]):
        write_input_file(tmp_path, SAVED_NETWORKS, [network])
        source = write_input_file(
            tmp_path, DAILY_DEMAND, [(zone, tables.day(n), 5e5) for n in range(30)]
        )
        result_df = forecasts.stream_next_day_forecast(spark, source, output=source)
        assert_rows_equal(
            result_df, run_sql(source, get_job_sql(forecasts.stream_next_day_forecast))
        )


def test_single_day_batch_and_compaction_skip_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_reading(day: int, hour: int) -> tuple:
        return 1, f"{tables.day(day)} {hour:02}:00", 5.0, tables.day(day), tables.NOON

    monkeypatch.setattr(runner, "MAX_COMMITS", 2)
    source = write_input_file(
        tmp_path, INTRADAY_ACTUALS, [make_reading(day, 0) for day in range(0, 120, 5)]
    )
    monitors.stream_daily_totals(spark, source, output=source)
    affected_partitions = {"on_day=2019-05-11", "month=2019-05-01"}
    existing_files = set(tmp_path.glob("stream_*/**/*.parquet"))
    unaffected_files = {
        file: file.read_bytes()
        for file in existing_files
        if file.parent.name not in affected_partitions
    }
    assert len(unaffected_files) == 23 + 3
    for file in unaffected_files:
        file.write_text("made-up damage that would fail any read")

    write_input_file(tmp_path, INTRADAY_ACTUALS, [make_reading(40, 1)])
    monitors.stream_daily_totals(spark, source, output=source)
    new_files = set(tmp_path.glob("stream_*/**/*.parquet")) - existing_files
    assert sorted(file.parent.name for file in new_files) == sorted(
        [*affected_partitions] * 2
    )
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    totals_table = StoredTable.open(spark, f"{source}/stream_daily_totals/totals")
    assert_rows_equal(
        totals_table.read(), run_sql(source, get_job_sql(monitors.stream_daily_totals))
    )
    assert [Path(folder).name for folder in totals_table.superseded()] == [
        "month=2019-05-01"
    ] * 2
