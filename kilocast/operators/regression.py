"""Single-pass linear regression, fitted per key or globally.

Each task reduces its examples for a key to the small triangular R factor of their QR decomposition. Factors
are merged by stacking and factoring again (Demmel et al. 2012). Only factors are shuffled, so a key may have
any number of examples, and the fit has the precision of QR rather than of the normal equations.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kilocast.functions.vectors import dot, last_elements
from kilocast.operators.penalties import Moments, Solver, least_squares
from kilocast.session import task_count

MAX_FACTORS_PER_MERGE = 256
OUTPUT_BATCH_ROWS = 512
FACTOR_FIELDS = "_count bigint, _width int, _cells array<double>"
MODEL_FIELDS = "penalty double, examples bigint, bias double, weights array<double>, means array<double>, mse double"


class _Summary(NamedTuple):
    """Training data for one key, as either raw ``[1, features, label]`` rows or their R factor."""

    key: tuple
    count: int
    matrix: np.ndarray


def fit_linear(
    examples_df: DataFrame,
    keys: Sequence[str],
    features: str | Column,
    label_col: str,
    solver: Solver = least_squares,
) -> DataFrame:
    """Regress ``label_col`` on the ``features`` array, with an intercept. Neither column may contain nulls.

    Returns one row per key and fitted model, with the ``penalty``, the number of ``examples``, the ``bias``,
    the ``weights`` on the original feature scale, the feature ``means`` and the training ``mse``.
    """

    def solve(summaries: Iterator[_Summary]) -> Iterator[tuple]:
        for summary in summaries:
            yield from _solve_models(summary, solver)

    factors_df = _repartition_factors(
        _compute_factors(examples_df, keys, features, label_col), keys
    )
    return _map_summaries(factors_df, keys, solve, MODEL_FIELDS)


def fit_expanding(
    examples_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    features: str | Column,
    label_col: str,
) -> DataFrame:
    """Fit a least-squares model per key and period on an expanding window of all earlier periods.

    Each example is read once, because each period's factor is merged into a cumulative factor.
    """

    def solve(summaries: Iterator[_Summary]) -> Iterator[tuple]:
        for _, period_summaries in groupby(summaries, lambda summary: summary.key[:-1]):
            cumulative = next(period_summaries)
            for summary in period_summaries:
                yield from _solve_models(
                    cumulative._replace(key=summary.key), least_squares
                )
                cumulative = _merge_summaries([cumulative, summary])

    factors_df = _repartition_factors(
        _compute_factors(examples_df, [*keys, period_col], features, label_col), keys
    )
    return _map_summaries(factors_df, [*keys, period_col], solve, MODEL_FIELDS)


def predict(features: str, num_features: int) -> Column:
    """Apply a row's ``bias`` and ``weights`` to a fixed-length feature array, unrolled for Spark code generation."""
    return F.expr(
        " + ".join(
            [
                "bias",
                *(f"weights[{i}] * `{features}`[{i}]" for i in range(num_features)),
            ]
        )
    )


def predict_from_history(history: str) -> Column:
    """Apply a row's autoregressive model of any order to the end of ``history``; null if the history is too short."""
    inputs = last_elements(F.col(history), F.size("weights"))
    return F.col("bias") + dot(inputs, F.col("weights"))


def weights_by_lag(models_df: DataFrame) -> DataFrame:
    """Explode autoregressive models into ``lag`` and ``weight`` rows. Lag 0 is the bias, lag 1 the latest value."""
    terms = F.concat(F.array("bias"), F.reverse("weights"))
    return models_df.select("*", F.posexplode(terms).alias("lag", "weight"))


def weights_by_name(models_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode models into ``term`` and ``weight`` rows: the intercept, then each feature in ``names``."""
    terms = F.map_from_arrays(
        F.lit(["intercept", *names]), F.concat(F.array("bias"), "weights")
    )
    return models_df.select("*", F.explode(terms).alias("term", "weight"))


def _compute_factors(
    examples_df: DataFrame, keys: Sequence[str], features: str | Column, label_col: str
) -> DataFrame:
    """Compute at most one R factor per key and task. At high task counts, pre-merge them in salted groups."""
    augmented_row = F.concat(
        F.array(F.lit(1.0)), features, F.array(F.col(label_col).cast("double"))
    )
    augmented_df = examples_df.select(
        *keys,
        F.lit(1).alias("_count"),
        (F.size(features) + 2).alias("_width"),
        augmented_row.alias("_cells"),
    )
    factors_df = _map_summaries(augmented_df, keys, _factor_rows, FACTOR_FIELDS)
    num_tasks = task_count(examples_df)
    if num_tasks <= MAX_FACTORS_PER_MERGE:
        return factors_df
    salted_df = factors_df.withColumn(
        "_salt", F.spark_partition_id() % math.isqrt(num_tasks)
    )
    return _map_summaries(
        _repartition_factors(salted_df, [*keys, "_salt"]),
        keys,
        _factor_rows,
        FACTOR_FIELDS,
    )


def _repartition_factors(factors_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        factors_df.repartition(task_count(factors_df), *keys)
        if keys
        else factors_df.repartition(1)
    )


def _map_summaries(
    rows: DataFrame,
    keys: Sequence[str],
    map_fn: Callable[[Iterator[_Summary]], Iterator[tuple]],
    fields_ddl: str,
) -> DataFrame:
    """Merge each partition's rows by key and apply ``map_fn``, holding one Arrow batch in memory at a time."""
    schema = StructType(
        [*(rows.schema[key] for key in keys), *StructType.fromDDL(fields_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            partial
            for batch in batches
            if batch.num_rows
            for partial in _split_by_key(batch, keys)
        )
        summaries = (
            _merge_summaries(group) for _, group in groupby(partials, attrgetter("key"))
        )
        for records in batched(map_fn(summaries), OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                [list(column) for column in zip(*records)], schema=arrow_schema
            )

    return (rows.sortWithinPartitions(*keys) if keys else rows).mapInArrow(
        process_partition, schema
    )


def _split_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[_Summary]:
    key_changed = np.zeros(batch.num_rows - 1, dtype=bool)
    for key in keys:
        key_changed |= (
            np.diff(
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            != 0
        )
    counts = batch["_count"].to_numpy()
    width = batch["_width"][0].as_py()
    for start, end in pairwise([0, *(np.flatnonzero(key_changed) + 1), batch.num_rows]):
        matrix = batch["_cells"][start:end].flatten().to_numpy().reshape(-1, width)
        yield _Summary(
            tuple(batch[key][start].as_py() for key in keys),
            int(counts[start:end].sum()),
            matrix,
        )


def _merge_summaries(partials: Iterable[_Summary]) -> _Summary:
    merged = None
    for key, count, matrix in partials:
        merged = merged or _Summary(key, 0, np.zeros((matrix.shape[1],) * 2))
        merged = _Summary(
            key,
            merged.count + count,
            np.linalg.qr(np.vstack([merged.matrix, matrix]), mode="r"),
        )
    return merged


def _factor_rows(summaries: Iterator[_Summary]) -> Iterator[tuple]:
    for key, count, r_factor in summaries:
        yield *key, count, len(r_factor), r_factor.ravel()


def _solve_models(summary: _Summary, solver: Solver) -> Iterator[tuple]:
    """Yield one row per fitted model. Keys with non-finite values are skipped so an overflow does not fail the job."""
    if not np.isfinite(summary.matrix).all():
        return
    moments = Moments(summary.count, summary.matrix)
    for penalty, scaled_weights in solver(moments):
        bias, weights = moments.in_original_units(scaled_weights)
        yield *summary.key, penalty, summary.count, bias, weights, moments.means, moments.mse(
            scaled_weights
        )
