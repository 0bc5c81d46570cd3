"""Aggregate forecast error metrics. Rows with a null actual or prediction are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MACHINE_EPSILON = 2.0**-52


def absolute_error(actual: str, prediction: str) -> Column:
    """Per-row absolute error."""
    return F.abs(F.col(actual) - F.col(prediction))


def mae(actual: str, prediction: str) -> Column:
    """Mean absolute error."""
    return F.avg(absolute_error(actual, prediction))


def mse(actual: str, prediction: str) -> Column:
    """Mean squared error."""
    error = absolute_error(actual, prediction)
    return F.avg(error * error)


def mape(actual: str, prediction: str) -> Column:
    """Mean absolute percentage error, as a fraction. Zero actuals can produce very large values."""
    return F.avg(
        absolute_error(actual, prediction)
        / F.greatest(F.abs(actual), F.lit(MACHINE_EPSILON))
    )


def huber(actual: str, prediction: str, delta: float = 1.0) -> Column:
    """Mean Huber loss: quadratic for errors up to ``delta`` and linear beyond."""
    error = absolute_error(actual, prediction)
    return F.avg(
        F.when(error <= delta, error * error / 2).otherwise(delta * (error - delta / 2))
    )


def median_ae(actual: str, prediction: str) -> Column:
    """Exact median absolute error. Buffers each group in memory, so use it for groups bounded by a date range."""
    return F.median(absolute_error(actual, prediction))


def r2(actual: str, prediction: str) -> Column:
    """Coefficient of determination (R-squared); null if the actual values are constant."""
    y_true = F.when(F.col(prediction).isNotNull(), F.col(actual))
    return F.when(
        F.min(y_true) < F.max(y_true),
        1 - F.try_divide(mse(actual, prediction), F.var_pop(y_true)),
    )
