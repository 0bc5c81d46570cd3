"""Jobs that fit ridge regression models of intraday demand on lagged plan values and the hour of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.errors import mae, mse
from kilocast.operators.intraday import FEATURES, build_feature_table, join_feeds
from kilocast.operators.penalties import ridge
from kilocast.operators.regression import fit_linear, predict, weights_by_name
from kilocast.operators.series import join_series, with_position
from kilocast.operators.splits import TRAIN, split_by_percent
from kilocast.session import materialize, resolve_output_folder
from kilocast.sources.intraday_feed import get_valid_records, read_records
from kilocast.sources.models import ModelStore
from kilocast.sources.series import INTRADAY, read_aligned_feeds, read_pairs
from kilocast.sources.stored import StoredTable
from kilocast.sources.tables import INTRADAY_PAYLOADS

STRENGTH = 0.1
MIN_HOLDOUT_EXAMPLES = 20
COMPLETE_EXAMPLE = "features IS NOT NULL AND dem IS NOT NULL"


def intraday_next_step_forecast(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    model_name: str = "ridge",
    strength: float = STRENGTH,
) -> DataFrame:
    """Fit a ridge model per zone from both raw intraday feeds, and return fitted values and next-step forecasts.

    ``ts`` is the forecast origin of ``next_prediction``, which uses the plan values at that time. Results are
    in-sample; see :func:`ridge_holdout_report` for a holdout evaluation. Writes each zone's distinct plan record
    count to the ``plan_records`` table and overwrites the models saved as ``model_name``.
    """
    output = resolve_output_folder(spark, output)
    parsed = read_records(INTRADAY_PAYLOADS.read(spark, source))
    records = materialize(parsed.drop("payload_id", "record_no").distinct())
    plan = get_valid_records(records, "plan")
    StoredTable(spark, f"{output}/plan_records").replace(
        plan.groupBy("zone_id").count()
    )
    pairs = join_feeds(plan, get_valid_records(records, "actuals"), INTRADAY)
    examples = build_feature_table(pairs, INTRADAY).filter(COMPLETE_EXAMPLE)
    models = fit_and_save(ModelStore(spark, output), model_name, examples, strength)
    return join_series(examples, models, INTRADAY, size="examples").select(
        "zone_id",
        "pos",
        "ts",
        "dem",
        predict("features", len(FEATURES)).alias("fitted"),
        predict("next_features", len(FEATURES)).alias("next_prediction"),
    )


def fit_and_save(
    store: ModelStore, model_name: str, examples: DataFrame, strength: float
) -> DataFrame:
    """Fit a ridge model per zone on complete ``examples``, overwrite ``model_name``, and return the models."""
    return store.save(
        model_name,
        fit_linear(examples, INTRADAY.keys, "features", "dem", ridge(strength)),
    )


def ridge_pooled_fit(
    spark: SparkSession, source: str, *, strength: float = STRENGTH
) -> DataFrame:
    """Fit one intraday ridge model across all zones and return its weights."""
    examples = build_feature_table(read_pairs(spark, source), INTRADAY).filter(
        COMPLETE_EXAMPLE
    )
    model = fit_linear(examples, (), "features", "dem", ridge(strength))
    return weights_by_name(model, FEATURES).select("term", "weight", "examples")


def ridge_holdout_report(
    spark: SparkSession, source: str, *, strength: float = STRENGTH
) -> DataFrame:
    """Evaluate each zone's ridge model on its last 30% of examples, with the grid operator's forecast as a baseline."""
    features = build_feature_table(read_aligned_feeds(spark, source).dropna(), INTRADAY)
    examples = with_position(
        materialize(features.select("zone_id", "ts", "features", "dem", "pre")),
        INTRADAY,
    )
    examples = examples.filter(F.col("length") >= MIN_HOLDOUT_EXAMPLES)
    is_train = split_by_percent() == TRAIN
    models = fit_linear(
        examples.filter(is_train), INTRADAY.keys, "features", "dem", ridge(strength)
    )
    return (
        join_series(
            examples.filter(~is_train), materialize(models), INTRADAY, size="examples"
        )
        .withColumn("prediction", predict("features", len(FEATURES)))
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("holdout_rows"),
            mae("dem", "prediction").alias("mae"),
            mse("dem", "prediction").alias("mse"),
            mae("dem", "pre").alias("pre_mae"),
        )
    )
