"""Test the side effects of ingest jobs: quarantined records, output files, and tables persisted across reruns."""

from collections import Counter
from datetime import date

import pytest

from kilocast.plans import audits, ingest, ridge, scoring
from kilocast.plans.ingest_sql import INTRADAY_FEED_INGEST_SQL
from kilocast.sources import inference, tables
from kilocast.sources.catalog import Namespace
from kilocast.sources.intraday_feed import get_valid_records, read_records
from kilocast.sources.stored import StoredTable
from tests.made_up import JUST_AFTER_NOON, NOON, make_intraday_body
from tests.support import assert_rows_equal, write_input_file, run_sql


def count_reasons(df) -> Counter:
    return Counter(row.reason for row in df.collect())


def assert_idempotent(job, spark, source, output):
    first_result = job(spark, source, output=str(output)).toArrow()
    assert_rows_equal(job(spark, source, output=str(output)), first_result)


def test_daily_ingest_quarantines_with_reasons(spark, made_up, tmp_path):
    assert_idempotent(ingest.daily_feed_ingest, spark, made_up, tmp_path)
    quarantine_df = StoredTable.open(spark, str(tmp_path / "daily_quarantine")).read()
    assert count_reasons(quarantine_df.filter("zone_id = 22")) == {
        "empty": 2,
        "malformed": 7,
        "no_series": 3,
        "no_points": 1,
    }
    assert count_reasons(quarantine_df.filter("payload_id = 4")) == {
        "bad_value": 8,
        "bad_date": 9,
    }


def test_intraday_ingest_quarantines_once(spark, made_up, tmp_path):
    assert_idempotent(ingest.intraday_feed_ingest, spark, made_up, tmp_path)
    quarantine_df = StoredTable.open(
        spark, str(tmp_path / "intraday_quarantine")
    ).read()
    assert count_reasons(quarantine_df.filter("payload_id >= 16")) == {
        "unreadable": 11,
        "bad_timestamp": 2,
    }


@pytest.mark.parametrize(
    "job", [ingest.intraday_actuals_merge, ingest.raw_payload_archive]
)
def test_job_is_idempotent(spark, made_up, tmp_path, job):
    assert_idempotent(job, spark, made_up, tmp_path)


def test_rerun_completes_interrupted_upsert(spark, made_up, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    expected = ingest.daily_series_upsert(spark, made_up).toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", raise_interrupted)
        ingest.daily_series_upsert(spark, made_up, output=str(tmp_path))
    assert_rows_equal(
        ingest.daily_series_upsert(spark, made_up, output=str(tmp_path)), expected
    )
    rerun_result = ingest.daily_series_upsert(
        spark, made_up, output=str(tmp_path)
    ).toArrow()
    assert_rows_equal(
        rerun_result.drop_columns("action"), expected.drop_columns("action")
    )
    assert set(rerun_result["action"].to_pylist()) == {"kept", "unchanged"}


def test_export_writes_plain_csv_and_replaces_previous_export(spark, made_up, tmp_path):
    first_count = ingest.daily_csv_export(spark, made_up, output=str(tmp_path)).count()
    second_df = ingest.daily_csv_export(
        spark, made_up, output=str(tmp_path), eval_start=date(2019, 4, 2)
    )
    assert (second_df.count(), second_df.filter("dataset = 'train'").count()) == (
        first_count,
        4,
    )
    [csv_path] = tmp_path.glob("csv/generation=2/*/dataset=train/*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "zone_id,times,values" and "20,2019-04-01,0.25" in lines


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    # The last CSV line is deliberately malformed.
    csv_text = "times,values\n2019-04-01,1\n2019-04-01,1\nnonsense\n"
    output = str(tmp_path / "output")
    for file_id in (1, 2):
        source = write_input_file(
            tmp_path, tables.CSV_FILES, [(file_id, 5, "train", csv_text)]
        )
        loaded_df = ingest.csv_warehouse_load(spark, source, output=output)
    assert_rows_equal(
        loaded_df,
        [("train", file_id, 5, date(2019, 4, 1), 1.0, 2) for file_id in (1, 1, 2, 2)],
    )
    rejected_df = Namespace(spark, f"{output}/warehouse").table("rejected_lines")
    assert_rows_equal(
        rejected_df.select("file_id", "line_no", "line"),
        [(1, 3, "nonsense"), (2, 3, "nonsense")],
    )


def test_only_newer_versions_replace_stored_models(spark, tmp_path):
    batches = {
        "first": [
            (1, 7, NOON, 0.5, [1.0, 2.0, 3.0]),
            (2, 8, JUST_AFTER_NOON, 0.25, [4.0]),
        ],
        "second": [
            (3, 7, JUST_AFTER_NOON, 0.1, [5.0]),
            (4, 8, NOON, 9.0, [9.0]),
            (1, 7, NOON, 0.5, [1.0, 2.0, 3.0]),
        ],
    }
    for name, model_rows in batches.items():
        source = write_input_file(
            tmp_path / name, tables.SAVED_LINEAR_MODELS, model_rows
        )
        stored_df = scoring.model_store_replace(spark, source, output=str(tmp_path))
    assert_rows_equal(
        stored_df,
        [(7, 0, 3, 0.1, 2), (7, 1, 3, 5.0, 2), (8, 0, 2, 0.25, 2), (8, 1, 2, 4.0, 2)],
        tolerance=0,
    )


def test_schema_inference_writes_typed_tables(spark, made_up, tmp_path):
    fields_df = audits.intraday_schema_inference(spark, made_up, output=str(tmp_path))
    actuals_df = StoredTable.open(spark, str(tmp_path / "actuals_records")).read()
    assert actuals_df.count() == fields_df.filter("feed = 'actuals'").first().records
    expected_dtypes = {
        "Dem_": "bigint",
        "hz": "double",
        "ok": "boolean",
        "nested": "string",
        "odd_name": "bigint",
    }
    assert expected_dtypes.items() <= dict(actuals_df.dtypes).items()
    assert_rows_equal(
        actuals_df.filter("Dem_ = 5").select("hz", "nested", "dem"),
        [(50.0, '{"a":[1]}', None)],
    )

    other_feed_df = StoredTable.open(spark, str(tmp_path / "other_records")).read()
    assert other_feed_df.filter("note = 'a),{(b'").count() == 1
    assert len(other_feed_df.columns) == 2 + fields_df.filter("feed = 'other'").count()


def test_schema_inference_handles_wide_feed_with_unsafe_name(spark, tmp_path):
    body = make_intraday_body([{}, {f"f{n}": n for n in range(1001)}])
    source = write_input_file(
        tmp_path,
        tables.INTRADAY_PAYLOADS,
        [(1, 1, "../Wide", date(2017, 2, 14), NOON, body)],
    )
    with pytest.raises(ValueError, match="more than 1000 fields"):
        audits.intraday_schema_inference(spark, source, output=source, max_fields=1000)
    audits.intraday_schema_inference(spark, source, output=source)
    wide_df = StoredTable.open(
        spark, f"{source}/{inference.table_name('../Wide')}"
    ).read()
    assert [dtype for _, dtype in wide_df.dtypes] == [
        "bigint"
    ] * 1003 and wide_df.select("f1000").first()[0] == 1000
    assert len(list(tmp_path.glob("wide_*_records"))) == 1


def test_next_step_forecast_writes_distinct_plan_record_counts(
    spark, made_up, tmp_path
):
    ridge.intraday_next_step_forecast(spark, made_up, output=str(tmp_path))
    counts_sql = f"SELECT zone_id, count(*) AS count FROM ({INTRADAY_FEED_INGEST_SQL}) WHERE feed = 'plan' GROUP BY ALL"
    assert_rows_equal(
        StoredTable.open(spark, str(tmp_path / "plan_records")).read(),
        run_sql(made_up, counts_sql),
    )


def test_skip_first_controls_whether_first_record_is_dropped(spark, tmp_path):
    body = make_intraday_body(
        [{"ts": "2017-02-14 00:00", "dem": 1}, {"ts": "2017-02-14 00:10", "dem": 3}]
    )
    source = write_input_file(
        tmp_path,
        tables.INTRADAY_PAYLOADS,
        [(1, 1, "actuals", date(2017, 2, 14), NOON, body)],
    )
    for skip_first, expected in ((True, [(3.0,)]), (False, [(1.0,), (3.0,)])):
        records_df = read_records(
            tables.INTRADAY_PAYLOADS.read(spark, source), skip_first=skip_first
        )
        assert_rows_equal(
            get_valid_records(records_df, "actuals").select("dem"), expected
        )
