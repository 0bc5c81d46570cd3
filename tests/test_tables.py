from datetime import date

import pytest
from pyspark.errors import AnalysisException

from kilocast.sources.catalog import Namespace
from kilocast.sources.tables import DAILY_DEMAND, FEEDER_LOADS
from kilocast.streaming.forecasts import stream_one_lag_refit
from tests.support import assert_rows_equal, create_dataframe

ROWS = [(7, date(2020, 5, day), day * 1e6) for day in (1, 2, 3)]


@pytest.fixture(scope="module")
def namespace(spark, tmp_path_factory) -> str:
    warehouse = Namespace(spark, str(tmp_path_factory.mktemp("catalog")))
    df = create_dataframe(spark, ROWS, "zone_id int, times date, demand double")
    warehouse.replace(
        "daily_demand", df.selectExpr("'unused' AS note", "demand", "times", "zone_id")
    )
    return warehouse.name


@pytest.mark.parametrize("suffix", ["", ".daily_demand"])
def test_catalog_tables_are_read_with_declared_schema(spark, namespace, suffix):
    df = DAILY_DEMAND.read(spark, f"catalog:{namespace}{suffix}")
    assert_rows_equal(df, create_dataframe(spark, ROWS, DAILY_DEMAND.schema).toArrow())


def test_catalog_table_can_be_streamed(spark, namespace):
    assert_rows_equal(
        stream_one_lag_refit(spark, f"catalog:{namespace}"), [(7, 2, 1.0, 1.0, 4.0)]
    )


def test_table_with_missing_column_is_rejected(spark, namespace):
    with pytest.raises(AnalysisException, match="feeder_id"):
        FEEDER_LOADS.read(spark, f"catalog:{namespace}.daily_demand")
