"""Mix corpus sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source, and a source's sampling rate is its target divided by its size. Each document is
emitted ``floor(rate)`` times, plus once more if a seeded hash of its id falls below the rate's fractional part.
Sources with few documents or skewed document sizes can have a large sampling error, so each may use the best of
several draws. Everything runs as Spark expressions, and no step requires the sources to fit in a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.llm.frames import (
    content_hash,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
    with_global_rank,
)
from kilocast.session import MAX_BROADCAST_ROWS, materialize

NUM_DRAWS = 32

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_column: str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null text."""
    return F.regexp_count(sanitize_text(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def compute_sampling_rates(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_repeats: float = math.inf,
    source_column: str = "source",
) -> DataFrame:
    """Compute the ``source_size`` in tokens, ``weight``, ``target`` and sampling ``rate`` of each ``source``.

    A budget of ``total_share`` times the total size is split across sources by weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed by weight to the other sources. If all
    are capped, the mix falls short of the budget. ``weights`` is either a mapping by source, where missing sources
    default to 0, or a sequence cycled over the sources in code point order. ``draw`` is 0; see
    :func:`with_best_draws`.

    Null is treated as a separate source and sorts last. Null sizes count as 0, and a source of size 0 has rate 0.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, total_share, max_repeats) < 0:
        raise ValueError(
            "A mix needs at least one weight, and no negative weight, share or limit"
        )
    sources = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(F.nvl(size, F.lit(0))).alias("source_size")
    )
    limit = F.when(
        F.col("source_size") > 0, F.col("source_size") * float(max_repeats)
    ).otherwise(0.0)
    sources = _with_weights(materialize(sources), weights).withColumn("limit", limit)
    target = F.least(
        "limit", F.col("weight") * _solve_tokens_per_weight(sources, total_share)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    sampling_columns = (
        target.alias("target"),
        rate.alias("rate"),
        F.lit(0).alias("draw"),
    )
    return sources.select("source", "source_size", "weight", *sampling_columns)


def with_best_draws(
    rates: DataFrame,
    docs: DataFrame,
    size: Column,
    *,
    draws: int = NUM_DRAWS,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return ``rates`` with the ``draw`` closest to each source's target. Use the same ``seed`` when mixing.

    A single pass computes the sampled size for each of ``draws`` independent draws, which reduces the error by
    about that factor compared with one draw. The trade-off is that a document making up much of its source is no
    longer sampled with exactly the probability given by the rate. Ties and sources without documents resolve to
    the first draw. Null sizes count as 0.
    """
    if draws < 1:
        raise ValueError("A mix needs at least one draw")
    rates = materialize(rates)
    hashed_docs = docs.select(
        F.col(source_column), size, _sampling_hash(seed, id_column, source_column)
    )
    docs_with_rates = _join_source_rates(
        hashed_docs.toDF("source", "size", "ticket"), rates, "source", "mix"
    )
    sampled_sizes = (
        F.sum(
            F.col("size") * _copy_count(F.col("mix.rate"), F.col("ticket"), F.lit(draw))
        )
        for draw in range(draws)
    )
    draw_totals = docs_with_rates.groupBy(F.col("source").alias("drawn_from")).agg(
        F.array(*sampled_sizes).alias("taken")
    )
    errors = F.transform(
        "taken",
        lambda total, draw: F.struct(
            F.abs(total - F.col("target")), draw.alias("draw")
        ),
    )
    joined = rates.join(
        draw_totals, F.col("source").eqNullSafe(F.col("drawn_from")), "left"
    )
    return joined.withColumn(
        "draw", F.coalesce(F.array_min(errors)["draw"], F.lit(0))
    ).select(rates.columns)


def with_copy_counts(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    For fixed ``rates``, the count depends only on the seed, id and source. Reruns are therefore deterministic, and
    rows that share these values (duplicate rows or null ids) get the same count. Sources missing from ``rates``
    get no copies.
    """
    struct_column = unique_column_name(docs, "mix")
    return with_struct_fields(
        _with_sampling_outcome(
            docs, rates, seed, id_column, source_column, struct_column
        ),
        F.col(struct_column),
    ).drop(struct_column)


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Emit each row of ``docs``, unchanged, the number of times given by :func:`with_copy_counts`."""
    struct_column = unique_column_name(docs, "mix")
    copies = F.array_repeat(F.lit(0), F.col(struct_column)["copies"].cast("int"))
    return (
        _with_sampling_outcome(
            docs, rates, seed, id_column, source_column, struct_column
        )
        .withColumn(struct_column, F.explode(copies))
        .drop(struct_column)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_cycle = F.lit([float(weight) for weight in weights])
    ranked = with_global_rank(sources, [F.asc_nulls_last("source")], "rank")
    return ranked.withColumn(
        "weight", weight_cycle[(F.col("rank") % len(weights)).cast("int")]
    )


def _solve_tokens_per_weight(sources: DataFrame, total_share: float) -> float:
    """Find the tokens per unit weight by redistributing the excess of capped sources until no more hit their cap."""
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("limit") <= F.col("weight") * tokens_per_weight
        remaining_budget = F.sum("source_size") * float(total_share) - F.sum(
            F.when(is_capped, F.col("limit")).otherwise(0.0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate


def _with_sampling_outcome(
    docs: DataFrame,
    rates: DataFrame,
    seed: int,
    id_column: str,
    source_column: str,
    struct_column: str,
) -> DataFrame:
    rate = F.coalesce(F.col(struct_column)["rate"], F.lit(0.0))
    copies = _copy_count(
        rate,
        _sampling_hash(seed, id_column, source_column),
        F.col(struct_column)["draw"],
    )
    outcome = F.struct(
        f"{struct_column}.source_size",
        f"{struct_column}.target",
        copies.alias("copies"),
    )
    return _join_source_rates(
        docs, materialize(rates), source_column, struct_column
    ).withColumn(struct_column, outcome)


def _join_source_rates(
    docs: DataFrame, rates: DataFrame, source_column: str, struct_column: str
) -> DataFrame:
    """Left-join ``rates`` to ``docs`` by source, as a struct in ``struct_column``. ``rates`` is read twice."""
    join_key = unique_column_name(docs, "source")
    rate_struct = F.struct("source_size", "target", "rate", "draw")
    rates = rates.select(
        content_hash("source").alias(join_key), rate_struct.alias(struct_column)
    )
    # Above this limit, fall back to a shuffle join, structured so that AQE can split a skewed source.
    rates = F.broadcast(rates) if rates.count() <= MAX_BROADCAST_ROWS else rates
    return (
        docs.withColumn(join_key, content_hash(source_column))
        .join(rates, join_key, "left")
        .drop(join_key)
    )


def _sampling_hash(seed: int, id_column: str, source_column: str) -> Column:
    return F.xxhash64(F.lit(seed), id_column, source_column)


def _copy_count(rate: Column, sampling_hash: Column, draw: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64(sampling_hash, draw), 11) / 2**53
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")
