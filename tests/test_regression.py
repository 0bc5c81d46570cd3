import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from kilocast.operators import regression
from kilocast.operators.penalties import Moments, lasso, ridge
from tests import brute_force as brute
from tests.support import assert_rows_equal, create_dataframe

SCHEMA = "key string, x array<double>, y double"


def make_regression_data(seed: int, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(num_rows, 3)) @ rng.normal(size=(3, 3)) + [100, 0, -5]
    return x, x @ [2, 0, -1] + rng.normal(size=num_rows)


def create_regression_df(spark, datasets: dict):
    rows = [
        (key, features, label)
        for key, (x, y) in datasets.items()
        for features, label in zip(x, y)
    ]
    return create_dataframe(spark, rows, SCHEMA).repartition(7)


@pytest.mark.parametrize("merge_limit", [256, 1], ids=["one merge", "two merges"])
def test_fit_linear_handles_keys_spread_across_partitions(
    spark, monkeypatch, merge_limit
):
    monkeypatch.setattr(regression, "MAX_FACTORS_PER_MERGE", merge_limit)
    datasets = {
        "hot": make_regression_data(1, 5000),
        "just enough": make_regression_data(2, 4),
        None: make_regression_data(3, 30),
    }
    x, y = make_regression_data(4, 30)
    unsolvable = {
        "too few": (x[:3], y[:3]),
        "constant": (x * [0, 1, 1] + 0.1, y),
        "twins": (x[:, [0, 0, 1]], y),
    }
    unsolvable["overflow"] = (x * 1e306, y)
    models_df = regression.fit_linear(
        create_regression_df(spark, datasets | unsolvable), ["key"], "x", "y"
    )
    solutions = {
        key: brute.least_squares(*dataset) for key, dataset in datasets.items()
    }
    expected = [
        (key, len(datasets[key][1]), coefs[0], list(coefs[1:]))
        for key, coefs in solutions.items()
    ]
    assert_rows_equal(
        models_df.select("key", "examples", "bias", "weights"), expected, tolerance=1e-8
    )


def test_large_feature_offset_preserves_precision(spark):
    x, _ = make_regression_data(5, 200)
    x = np.rint(x * 8)
    [model] = regression.fit_linear(
        create_regression_df(spark, {"a": (x + 1e8, x @ [2, 3, -1])}), [], "x", "y"
    ).collect()
    assert model.weights == pytest.approx([2, 3, -1], abs=1e-6)


@pytest.mark.parametrize(
    ("solver", "elastic_net"),
    [(ridge(0.7), 0.0), (lasso([0.7]), 1.0)],
    ids=["ridge", "lasso"],
)
def test_regularized_fits_match_mllib(spark, solver, elastic_net):
    df = create_regression_df(spark, {"a": make_regression_data(6, 300)})
    estimator = LinearRegression(
        labelCol="y", regParam=0.7, elasticNetParam=elastic_net, tol=1e-14, maxIter=1000
    )
    mllib_model = estimator.fit(df.withColumn("features", array_to_vector("x")))
    actual_df = regression.fit_linear(df, [], "x", "y", solver).select(
        "bias", "weights", "mse"
    )
    assert_rows_equal(
        actual_df,
        [
            (
                mllib_model.intercept,
                list(mllib_model.coefficients),
                mllib_model.summary.meanSquaredError,
            )
        ],
        tolerance=1e-5,
    )


@pytest.mark.parametrize("seed", range(40))
def test_lasso_is_optimal_even_with_collinear_features(seed):
    rng = np.random.default_rng(seed)
    num_rows = rng.choice([5, 60])
    rank = rng.choice([1, 3, 12])
    x = rng.normal(size=(num_rows, rank)) @ rng.integers(-2, 3, size=(rank, 12))
    y = x @ rng.normal(size=12) + rng.normal(size=num_rows)
    r_factor = np.linalg.qr(
        np.vstack([np.zeros((14, 14)), np.column_stack([brute.add_intercept(x), y])]),
        mode="r",
    )
    moments = Moments(num_rows, r_factor)
    for reg_param, weights in lasso([0.0, 1e-3, 0.1, 100.0])(moments):
        neg_gradient = moments.design.T @ (moments.label - moments.design @ weights)
        assert np.abs(neg_gradient).max() <= reg_param + 1e-9
        assert neg_gradient[weights != 0] == pytest.approx(
            reg_param * np.sign(weights[weights != 0]), abs=1e-9
        )
