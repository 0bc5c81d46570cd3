"""The whole warehouse workflow as one restartable job."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.operators.arima import forecast_auto_arima
from kilocast.operators.lag_models import evaluate
from kilocast.operators.splits import EVAL, TRAIN, split_at_date
from kilocast.plans.arima import fit_and_save
from kilocast.plans.defaults import EVAL_START, LAGS
from kilocast.plans.lag_regression import LAG_TABLE, replace_lag_table, tune_and_save
from kilocast.session import resolve_output_folder, run_concurrently
from kilocast.sources.catalog import Namespace, validate_name
from kilocast.sources.csv_files import csv_export_table, read_with_inferred_schema
from kilocast.sources.folders import Folder
from kilocast.sources.models import ModelStore
from kilocast.sources.series import DAILY, read_daily_feed

EXPORT_SCHEMA = "zone_id bigint, times date, values double, dataset string"
TRAIN_TABLE = "feed_train"
EVAL_TABLE = "feed_eval"
ARIMA_MODEL = "arima"
LINEAR_MODEL = "lag_regression"

logger = logging.getLogger(__name__)


def warehouse_forecast_run(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    namespace: str | None = None,
    run_id: str = "first",
    eval_start: date = EVAL_START,
) -> DataFrame:
    """Go from the daily feed through CSV and named tables to ARIMA and tuned lag models, and summarise per zone.

    Called again with the same ``output`` and ``run_id`` it continues after the last finished stage. A new
    ``run_id`` does every stage again and replaces the tables and models.
    """
    run = WarehouseRun(
        spark, source, resolve_output_folder(spark, output), namespace, eval_start
    )
    run.finish(run_id)
    return run.summary()


class WarehouseRun:
    """The stages of the workflow. Each reads what earlier ones stored and replaces its own results."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        namespace: str | None,
        eval_start: date,
    ):
        self._spark = spark
        self._source = source
        self._output = output
        self._eval_start = eval_start
        self._export = csv_export_table(spark, f"{output}/feed_csv", EXPORT_SCHEMA)
        self._warehouse = Namespace(spark, f"{output}/warehouse", namespace)
        self._store = ModelStore(spark, output)

    def finish(self, run_id: str) -> None:
        """Do the stages that this run has not yet marked as finished. The two models proceed side by side."""
        finished = Folder(self._spark, f"{self._output}/runs/{validate_name(run_id)}")

        def do(*stages: Callable[[], None]) -> None:
            for stage in stages:
                if finished.exists(stage.__name__):
                    logger.info(
                        "Run %s has already finished %s", run_id, stage.__name__
                    )
                else:
                    stage()
                    finished.write_text(stage.__name__, "")

        do(self.export_csv, self.load_tables, self.build_lags)
        run_concurrently(
            self._spark,
            lambda: do(self.fit_arima),
            lambda: do(self.tune_linear, self.predict),
        )

    def export_csv(self) -> None:
        """Write the feed's newest values, in GWh, as a training and an evaluation CSV folder."""
        rows = read_daily_feed(self._spark, self._source).withColumnRenamed(
            "value", "values"
        )
        self._export.replace(
            rows.withColumn("dataset", split_at_date("times", self._eval_start))
        )

    def load_tables(self) -> None:
        """Load the CSV folders into the named tables ``feed_train`` and ``feed_eval``."""
        [folder] = self._export.commits()
        rows = read_with_inferred_schema(
            self._spark, folder, EXPORT_SCHEMA
        ).withColumnRenamed("values", "value")
        for dataset, table in ((TRAIN, TRAIN_TABLE), (EVAL, EVAL_TABLE)):
            self._warehouse.replace(table, rows.filter(F.col("dataset") == dataset))

    def fit_arima(self) -> None:
        """Fit and save an automatic ARIMA model per zone."""
        fit_and_save(self._store, ARIMA_MODEL, self._warehouse.table(TRAIN_TABLE))

    def build_lags(self) -> None:
        """Replace the lag table of both data sets."""
        rows = self._warehouse.table(TRAIN_TABLE).unionByName(
            self._warehouse.table(EVAL_TABLE)
        )
        replace_lag_table(self._warehouse, rows, LAGS)

    def tune_linear(self) -> None:
        """Tune and save an L1 model per zone."""
        tune_and_save(self._store, LINEAR_MODEL, self._warehouse.table(LAG_TABLE), LAGS)

    def predict(self) -> None:
        """Apply the saved L1 models to the evaluation set, giving the named table ``predictions``."""
        rows = self._warehouse.table(LAG_TABLE).filter(F.col("dataset") == EVAL)
        self._warehouse.replace(
            "predictions", evaluate(rows, DAILY, self._store.load(LINEAR_MODEL), LAGS)
        )

    def summary(self) -> DataFrame:
        """Per zone: what was loaded, the ARIMA forecast for the next step, and the L1 model's error."""
        training = F.col("dataset") == TRAIN
        loaded = (
            self._warehouse.table(LAG_TABLE)
            .groupBy("zone_id")
            .agg(
                F.count_if(training).alias("train_rows"),
                F.count_if(~training).alias("eval_rows"),
                F.avg(F.when(training, F.col("value"))).alias("train_mean"),
                F.count_if(training & (F.col("pos") >= LAGS)).alias("full_lag_rows"),
            )
        )
        forecasts = forecast_auto_arima(self._store.load(ARIMA_MODEL), 1)
        next_step = forecasts.select(
            "zone_id", F.col("prediction").alias("arima_prediction")
        )
        errors = (
            self._warehouse.table("predictions").select("zone_id", "mape").distinct()
        )
        return loaded.join(next_step, "zone_id", "left").join(errors, "zone_id", "left")
