"""Jobs that fit sparse linear models of daily demand on weekday and lag features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.operators.lag_models import (
    L1_STRENGTHS,
    evaluate,
    feature_names,
    lag_table,
    run_l1_trials,
)
from kilocast.operators.penalties import lasso
from kilocast.operators.regression import fit_linear, weights_by_name
from kilocast.operators.series import with_position
from kilocast.operators.splits import EVAL, TRAIN, split_at_date
from kilocast.operators.windows import lag_means
from kilocast.plans.defaults import EVAL_START, LAGS
from kilocast.session import materialize, resolve_output_folder
from kilocast.sources.catalog import Namespace
from kilocast.sources.models import ModelStore
from kilocast.sources.series import DAILY, read_daily

LAG_TABLE = "lag_features"
TRIAL_REPORT = (
    "zone_id",
    "trial",
    "l1",
    "holdout_rows",
    "mae",
    "mse",
    "median_ae",
    "r2",
    "best",
)


def lag_regression_evaluation(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    namespace: str | None = None,
    model_name: str = "lag_regression",
    eval_start: date = EVAL_START,
    lags: int = LAGS,
) -> DataFrame:
    """Tune an L1 model on each zone's history, predict the evaluation period, and report its percentage error.

    Overwrites the catalog table ``lag_features``, the ``model_name`` models and the ``<model_name>_trials`` report.
    """
    output = resolve_output_folder(spark, output)
    warehouse = Namespace(spark, f"{output}/warehouse", namespace)
    store = ModelStore(spark, output)
    daily = read_daily(spark, source).withColumn(
        "dataset", split_at_date("times", eval_start)
    )
    replace_lag_table(warehouse, daily, lags)
    features = warehouse.table(LAG_TABLE)
    tune_and_save(store, model_name, features, lags)
    return evaluate(
        features.filter(F.col("dataset") == EVAL), DAILY, store.load(model_name), lags
    )


def replace_lag_table(warehouse: Namespace, rows: DataFrame, lags: int) -> None:
    """Overwrite the lag feature table from daily ``rows``, computing lags separately for each ``dataset``."""
    series = rows.select("zone_id", "times", "dataset", "value")
    warehouse.replace(LAG_TABLE, lag_table(series, DAILY.within("dataset"), lags))


def tune_and_save(
    store: ModelStore, model_name: str, features: DataFrame, lags: int
) -> None:
    """Run the L1 trials on the training set, then save all trial metrics and the best model for each zone."""
    trials = store.save(
        f"{model_name}_trials",
        run_l1_trials(features.filter(F.col("dataset") == TRAIN), DAILY, lags),
    )
    store.save(
        model_name,
        trials.filter("best").select("zone_id", "l1", "bias", "weights", "means"),
    )


def l1_trial_report(
    spark: SparkSession,
    source: str,
    *,
    eval_start: date = EVAL_START,
    lags: int = LAGS,
    strengths: tuple[float, ...] = L1_STRENGTHS,
) -> DataFrame:
    """Fit a model per L1 strength on the first 70% of each zone's history, and report holdout errors on the rest."""
    history = read_daily(spark, source).filter(
        split_at_date("times", eval_start) == TRAIN
    )
    return run_l1_trials(
        lag_table(history, DAILY, lags), DAILY, lags, strengths
    ).select(*TRIAL_REPORT)


def lasso_pooled_fit(
    spark: SparkSession, source: str, *, lags: int = LAGS, strength: float = 0.001
) -> DataFrame:
    """Fit one lasso model across all zones and return its weights. Missing lags are imputed with the per-lag mean."""
    daily = materialize(read_daily(spark, source).drop("demand"))
    means = (
        with_position(daily, DAILY).agg(*lag_means("value", lags)).fillna(0.0).first()
    )
    imputed = lag_table(daily, DAILY, lags).fillna(means.asDict())
    model = fit_linear(
        imputed, (), F.array(*feature_names(lags)), "value", lasso([strength])
    )
    return weights_by_name(model, feature_names(lags)).select(
        "term", "weight", "examples"
    )
