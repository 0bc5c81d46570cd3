import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kilocast.sources.catalog import Namespace
from kilocast.sources.csv_files import read_with_inferred_schema
from kilocast.sources.stored import StoredTable, by_month
from tests.support import assert_rows_equal, create_dataframe

SCHEMA = "day date, version int, value double"
MAY, JUNE = date(2020, 5, 9), date(2020, 6, 9)


@pytest.fixture
def rows(spark):
    return lambda *records: create_dataframe(spark, records, SCHEMA)


@pytest.fixture(params=[None, by_month("day")], ids=["whole", "by month"])
def table(spark, tmp_path, request):
    return lambda **options: StoredTable(
        spark, str(tmp_path / "a table"), SCHEMA, partition=request.param, **options
    )


def test_missing_or_empty_table_has_no_rows(table, rows):
    assert not table().exists() and table().read().count() == 0
    table(key=["day"]).append(rows()).append(rows()).append(rows())
    assert table(key=["day"]).read(near=rows((MAY, 1, 1.0))).count() == 0
    assert_rows_equal(
        table(key=["day"]).upsert_newer(rows((MAY, 1, 1.0)), ["version"]).read(),
        [(MAY, 1, 1.0)],
    )


def test_replace_preserves_previous_generation_files(table, rows):
    previous_df = (
        table().replace(rows((MAY, 1, 1.0))).append(rows((MAY, 2, 2.0))).read()
    )
    assert_rows_equal(table().replace(rows((JUNE, 3, 3.0))).read(), [(JUNE, 3, 3.0)])
    assert previous_df.count() == 2
    assert [folder.rpartition("/")[2] for folder in table().superseded()] == [
        "generation=1"
    ]


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table().replace(rows((MAY, 1, 1.0)))
    with pytest.raises(Exception, match="stopped"):
        write(
            table(),
            rows((JUNE, 2, 2.0))
            .repartition(2)
            .withColumn("value", F.raise_error("stopped").cast("double")),
        )
    # Simulate a failure after the data files are written but before the _SUCCESS marker is created.
    (
        Path(write(table(), rows((JUNE, 3, 3.0))).commits()[-1].removeprefix("file:"))
        / "_SUCCESS"
    ).unlink()
    assert_rows_equal(table().read(), [(MAY, 1, 1.0)])
    assert_rows_equal(
        table().append(rows((JUNE, 4, 4.0))).read(), [(MAY, 1, 1.0), (JUNE, 4, 4.0)]
    )


def test_insert_missing_uses_null_safe_equality(table, rows):
    first_batch = [(MAY, 1, None), (MAY, 1, None), (MAY, 1, 0.0)]
    second_batch = [(MAY, 1, None), (MAY, 1, -0.0), (JUNE, None, 1.0)]
    result_df = (
        table()
        .insert_missing(rows(*first_batch))
        .insert_missing(rows(*second_batch))
        .read()
    )
    assert_rows_equal(result_df, [(MAY, 1, None), (MAY, 1, 0.0), (JUNE, None, 1.0)])


def test_upsert_never_overwrites_newer_row(spark, tmp_path, table, rows):
    keyed_table = table(key=["day"])
    for batch in (
        [(MAY, 1, 1.0), (JUNE, 5, 5.0)],
        [(MAY, 2, 2.0), (JUNE, 4, 4.0)],
        [(MAY, 3, None)],
        [(MAY, 0, 0.0)],
    ):
        keyed_table.upsert_newer(rows(*batch), ["version"])
    assert_rows_equal(keyed_table.read(), [(MAY, 3, None), (JUNE, 5, 5.0)])
    reopened_table = StoredTable.open(spark, str(tmp_path / "a table"))
    assert_rows_equal(reopened_table.compact().read(), [(MAY, 3, None), (JUNE, 5, 5.0)])
    partitions = {
        re.search(r"commit=(\d+)/(month=.*/)?", file).groups()
        for file in keyed_table.read().inputFiles()
    }
    assert partitions in (
        {("4", None)},
        {("4", "month=2020-05-01/"), ("0", "month=2020-06-01/")},
    )


def test_merge_reads_only_affected_month_partitions(spark, tmp_path, rows):
    monthly_table = StoredTable(spark, str(tmp_path), SCHEMA, partition=by_month("day"))
    monthly_table.replace(rows((MAY, 1, 1.0), (JUNE, 1, 1.0)))
    for file in tmp_path.glob("*/*/month=2020-05-01/*.parquet"):
        file.write_text("made-up damage that would fail any read")
    june_df = rows((JUNE, 1, 1.0), (JUNE, 2, 2.0))
    assert_rows_equal(
        monthly_table.insert_missing(june_df).read_matching(june_df, ["day"]),
        june_df.toArrow(),
    )


def test_named_tables_persist_independently_of_catalog(spark, tmp_path, rows):
    location = str(tmp_path / "it's here")
    first_namespace = Namespace(spark, location)
    first_namespace.append("loads", rows((MAY, 1, 1.0)))
    first_namespace.append("loads", rows((MAY, 2, 2.0)))
    assert (
        spark.sql(f"SELECT sum(version) FROM {first_namespace.name}.loads").first()[0]
        == 3
    )

    second_namespace = Namespace(spark, location, "seen_afresh")
    assert second_namespace.table("loads").count() == 2
    second_namespace.replace("loads", rows((JUNE, 9, 9.0)))
    assert_rows_equal(first_namespace.table("loads"), [(JUNE, 9, 9.0)])
    with pytest.raises(ValueError, match="other columns"):
        second_namespace.append("loads", rows().drop("value"))


def test_replace_rejects_table_registered_at_different_location(spark, tmp_path, rows):
    namespace = Namespace(spark, str(tmp_path / "first"))
    namespace.replace("loads", rows((MAY, 1, 1.0)))
    with pytest.raises(ValueError, match="does not lie at"):
        Namespace(spark, str(tmp_path / "second"), namespace.name).replace(
            "loads", rows()
        )
    assert namespace.table("loads").count() == 1


def test_unsafe_table_names_are_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="only letters"):
        Namespace(spark, str(tmp_path)).exists("../elsewhere")


def test_inferred_types_must_be_compatible_with_declared_schema(spark, tmp_path):
    (tmp_path / "part.csv").write_text("day,whole,nothing,word\n2020-05-09,1,,x\n")
    folder = str(tmp_path)
    assert_rows_equal(
        read_with_inferred_schema(
            spark, folder, "day date, whole double, nothing double"
        ),
        [(MAY, 1.0, None)],
    )
    with pytest.raises(ValueError, match="day holds date"):
        read_with_inferred_schema(spark, folder, "day double")
    with pytest.raises(Exception, match="word holds string"):
        read_with_inferred_schema(spark, folder, "word double").collect()
