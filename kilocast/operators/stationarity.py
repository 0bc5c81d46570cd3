"""Differencing order selection using the KPSS stationarity test (Kwiatkowski et al. 1992)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.functions.vectors import total
from kilocast.operators.series import Layout, with_window_columns

# The 5% critical value of the KPSS test for level stationarity.
KPSS_CRITICAL_VALUE = 0.463
# A range below this fraction of the series' magnitude is treated as floating-point noise.
NOISE_TOLERANCE = 1e-13


def with_differences(df: DataFrame, layout: Layout) -> DataFrame:
    """Add ``pos`` and the first difference, ``change``, which is null in the first row of each series."""
    value = F.col(layout.value)
    return with_window_columns(
        df,
        layout,
        lambda window: {"change": value - F.lag(value).over(window)},
        before=1,
    )


def differences(values_col: str) -> Column:
    """Return the first differences of an array. The result is one element shorter."""
    count = F.greatest(F.size(values_col) - 1, F.lit(0))
    return F.zip_with(
        F.slice(values_col, 2, count),
        F.slice(values_col, 1, count),
        lambda curr, prev: curr - prev,
    )


def with_differencing_order(series_df: DataFrame, values_col: str) -> DataFrame:
    """Add ``changes``, ``kpss_level``, ``kpss_diff`` and ``d``, computed from each row's ``values_col`` array.

    ``d`` is the lowest differencing order at which the test does not reject stationarity, capped at 2. Each
    series must be calendar-bounded.
    """
    scale = F.greatest(F.abs(F.array_min(values_col)), F.abs(F.array_max(values_col)))
    statistics = {
        "kpss_level": _kpss_statistic(F.col(values_col), scale),
        "kpss_diff": _kpss_statistic(F.col("changes"), scale),
    }
    order = (
        F.when(F.col("kpss_level") <= KPSS_CRITICAL_VALUE, 0)
        .when(F.col("kpss_diff") <= KPSS_CRITICAL_VALUE, 1)
        .otherwise(2)
    )
    return (
        series_df.withColumn("changes", differences(values_col))
        .withColumns(statistics)
        .withColumn("d", order)
    )


def varies(low: Column, high: Column, scale: Column) -> Column:
    """Check whether a range exceeds the floating-point noise expected for values of magnitude ``scale``."""
    return high - low > NOISE_TOLERANCE * scale


def _kpss_statistic(values: Column, scale: Column) -> Column:
    """Compute the KPSS statistic of an array, or 0 if the array is constant.

    With S the cumulative sum of deviations, the Bartlett-weighted long-run variance over ``span - 1`` lags
    equals ``sum((S[t] - S[t - span])^2) / (n * span)``, where S is 0 outside the series. This takes a single
    pass, using a second cumulative sum lagged by ``span`` values.
    """
    n, zero = F.size(values), F.lit(0.0)
    span = (F.floor(3 * F.sqrt(n) / 13) + 1).cast("int")
    deviations = F.zip_with(
        values,
        F.array_repeat(F.try_divide(total(values), n), n),
        lambda value, mean: value - mean,
    )
    # arrays_zip pads the shorter leading array with nulls, so its cumulative sum is null past the end.
    pairs = F.arrays_zip(
        deviations.alias("leading"),
        F.concat(F.array_repeat(zero, span), deviations, F.array(zero)).alias(
            "following"
        ),
    )

    def update_sums(acc: Column, pair: Column) -> Column:
        cumsum = F.coalesce(acc["leading"], zero)
        window_sum = cumsum - acc["following"]
        return F.struct(
            *(
                (acc[name] + pair[name]).alias(name)
                for name in ("leading", "following")
            ),
            (acc["squares"] + cumsum * cumsum).alias("squares"),
            (acc["energy"] + window_sum * window_sum).alias("energy"),
        )

    init = F.struct(
        *(zero.alias(name) for name in ("leading", "following", "squares", "energy"))
    )
    statistic = F.aggregate(
        pairs,
        init,
        update_sums,
        lambda acc: F.try_divide(acc["squares"] * span, n * acc["energy"]),
    )
    return F.when(
        varies(F.array_min(values), F.array_max(values), scale), statistic
    ).otherwise(0.0)
