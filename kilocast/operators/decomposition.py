"""Splitting series of dates into trend, seasons, spikes and level shifts.

All steps share the partitioning by series, so a whole decomposition needs one shuffle. Centred windows
read later rows: the components explain a history and must not be used as forecasting features.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from kilocast.operators.series import Layout

# Variation below this share of a series' level is floating-point noise.
NOISE_TOLERANCE = 1e-9
# A season counts if it explains this share of what the trend leaves, after allowing for its free effects.
MIN_SEASON_STRENGTH = 0.15
MIN_SEASON_CYCLES = 3
# Spikes and level shifts are measured against this many rows, in multiples of the typical step between rows.
NEIGHBOURHOOD_SIZE = 7
SPIKE_THRESHOLD = 5.0
SHIFT_THRESHOLD = 5.0


class Season(NamedTuple):
    """A cycle of ``days``. ``phase_sql`` is SQL for the place in it of the date ``{}``."""

    name: str
    days: int
    phase_sql: str

    def phase(self, time: str) -> Column:
        """The place of a date column in the cycle."""
        return F.expr(self.phase_sql.format(f"`{time}`"))


WEEKLY = Season("weekly", 7, "dayofweek({})")
YEARLY = Season("yearly", 365, "cast(least((dayofyear({}) - 1) div 7, 51) AS int)")
SEASONS = (WEEKLY, YEARLY)


def classical_decomposition(
    rows: DataFrame, layout: Layout, season: Season = WEEKLY
) -> DataFrame:
    """Add ``trend``, ``seasonal`` and ``remainder`` to null-free series that may have gaps.

    The trend is the mean over the cycle of dates centred on a row, null unless all are there. Each phase's
    effect is its mean distance from the trend, shifted so that the phases' effects average 0.
    """
    value = F.col(layout.value)
    reach = season.days // 2
    around = (
        layout.whole().orderBy(F.unix_date(layout.time)).rangeBetween(-reach, reach)
    )
    trend = F.when(
        F.count(value).over(around) == 2 * reach + 1, F.avg(value).over(around)
    )
    same_phase = layout.whole("_phase")
    once_per_phase = F.when(
        F.col(layout.time) == F.col("_phase_start"), F.col("_effect")
    )
    return (
        rows.withColumns({"trend": trend, "_phase": season.phase(layout.time)})
        .withColumns(
            {
                "_effect": F.avg(value - F.col("trend")).over(same_phase),
                "_phase_start": F.min(layout.time).over(same_phase),
            }
        )
        .withColumn(
            "seasonal", F.col("_effect") - F.avg(once_per_phase).over(layout.whole())
        )
        .withColumn("remainder", value - F.col("trend") - F.col("seasonal"))
        .drop("_phase", "_effect", "_phase_start")
    )


def compute_model_components(
    grid: DataFrame, layout: Layout, seasons: Sequence[Season] = SEASONS
) -> DataFrame:
    """Split series on a regular grid into columns that add up to the value.

    They are one column per season, which is 0 throughout a series where the season is not detected, then
    ``spike``, ``level_shift``, a smooth ``trend`` and the ``remainder``. The last two make up ``adjusted``,
    the series for ARIMA to model.

    Each step needs a median or total of the one before. As windows they would copy every row a dozen times, so
    a series, which the calendar bounds, goes through them all in one aggregate.
    """
    carried = grid.drop(*layout.keys).schema.toNullable()
    added = [
        "adjusted",
        *(season.name for season in seasons),
        "spike",
        "level_shift",
        "trend",
        "remainder",
    ]
    types = {field.name: field.dataType for field in carried} | dict.fromkeys(
        added, DoubleType()
    )
    # Some versions of Arrow sort the fields that they infer by name.
    names = carried.names
    returned = sorted(types)
    time = layout.time
    value = layout.value

    @F.arrow_udf(
        StructType([StructField(name, ArrayType(types[name])) for name in returned])
    )
    def components(*columns: pa.Array) -> dict:
        own = dict(zip(names, map(_unwrap_column, columns)))
        order = np.argsort(own[time], kind="stable")
        phases = zip(
            seasons,
            (
                phase.to_numpy(zero_copy_only=False)[order]
                for phase in columns[len(names) :]
            ),
        )
        parts = _decompose_series(
            own[time][order],
            own[value][order].astype(np.float64),
            own["step_days"][0],
            dict(phases),
        )
        places = np.argsort(order, kind="stable")
        return {
            name: parts[name][places] if name in parts else own[name]
            for name in returned
        }

    # A series whose step is too long to show a season needs no phases.
    phases = (
        F.when(F.col("step_days") <= season.days // 2, season.phase(time))
        for season in seasons
    )
    series = grid.groupBy(*layout.keys).agg(
        components(*names, *phases).alias("_arrays")
    )
    return series.select(
        *layout.keys,
        F.inline(F.arrays_zip(*(F.col("_arrays")[name].alias(name) for name in types))),
    )


def with_off_grid_rows(
    components: DataFrame, layout: Layout, seasons: Sequence[Season] = SEASONS
) -> DataFrame:
    """Give each observation that a grid lists as ``off_grid`` a row of :func:`model_components`, not ``on_grid``.

    It takes the trend and level of the grid date before it (or of the first one) and the seasons' effects at its
    own phase. What they leave is its remainder.
    """
    time = layout.time
    own = F.array(F.struct(layout.time, layout.value))
    entries = components.select(
        "*",
        F.posexplode(F.concat(own, F.nvl("off_grid", F.array()))).alias(
            "_entry", "_own"
        ),
    )
    rows = entries.withColumns(
        {
            "on_grid": F.col("_entry") == 0,
            **{name: F.col("_own")[name] for name in (time, layout.value)},
        }
    ).drop("_entry", "_own", "off_grid")

    def of_grid(name: str) -> Column:
        return F.when(F.col("on_grid"), F.col(name))

    carried = ("trend", "level_shift")
    borrowed = {
        name: F.nvl(
            F.last(of_grid(name), ignorenulls=True).over(layout.ordered()), name
        )
        for name in carried
    }
    everything = layout.ordered().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only a series with such observations lists its effects by phase.
    listed, effects = {}, {}
    for season in seasons:
        phase, name = (
            F.when(F.col("any_off_grid"), season.phase(time)),
            f"_{season.name}_effects",
        )
        entry = F.when(
            F.col("on_grid") & F.col("any_off_grid"), F.struct(phase, season.name)
        )
        listed[name] = F.collect_set(entry).over(everything)
        effect = F.try_element_at(F.map_from_entries(name), phase)
        effects[season.name] = of_grid(season.name).otherwise(
            F.coalesce(effect, F.lit(0.0))
        )
    left = F.col(layout.value) - F.expr(" + ".join([*borrowed, *effects]))
    rows = (
        rows.withColumns(borrowed | listed)
        .withColumns(effects)
        .drop("any_off_grid", *listed)
    )
    return rows.withColumns(
        {
            "observed": of_grid("observed").otherwise(True),
            "spike": of_grid("spike").otherwise(0.0),
            "remainder": of_grid("remainder").otherwise(left),
            "adjusted": of_grid("adjusted").otherwise(F.col("trend") + left),
        }
    )


def _unwrap_column(column: pa.Array) -> np.ndarray | list:
    """A column as an aggregate can return it cheaply: an Arrow scalar would be rebuilt value by value."""
    if column.null_count or not pa.types.is_primitive(column.type):
        return column.to_pylist()
    return (
        column.view(pa.int32()) if pa.types.is_date32(column.type) else column
    ).to_numpy(zero_copy_only=False)


def _decompose_series(
    days: np.ndarray, values: np.ndarray, step: int, phases: dict[Season, np.ndarray]
) -> dict[str, np.ndarray]:
    """Inside a task: the components of one series in time order."""
    parts, adjusted = {}, values
    with np.errstate(all="ignore"):
        for season, phase in phases.items():
            parts[season.name] = _season(days, adjusted, step, season, phase)
            adjusted = adjusted - parts[season.name]
        typical_step = _median(np.abs(np.diff(adjusted))) if len(adjusted) > 1 else 0.0
        for name, find in (
            ("spike", _detect_spikes),
            ("level_shift", _detect_level_shifts),
        ):
            parts[name] = find(adjusted, typical_step)
            adjusted = adjusted - parts[name]
        reach = NEIGHBOURHOOD_SIZE // 2
        places = np.arange(len(adjusted))
        trend = sum(_shifted_values(adjusted, reach)) / (
            np.minimum(places, reach) + 1 + np.minimum(places[::-1], reach)
        )
        return {
            **parts,
            "adjusted": adjusted,
            "trend": trend,
            "remainder": adjusted - trend,
        }


def _season(
    days: np.ndarray, values: np.ndarray, step: int, season: Season, phase: np.ndarray
) -> np.ndarray:
    """The season's median effect per phase, where the series is long enough and the effects are clear."""
    reach = season.days // 2
    nothing = np.zeros(len(values))
    if step > reach or days[-1] - days[0] < MIN_SEASON_CYCLES * season.days - step:
        return nothing
    # The centred mean is the difference of two running totals, so a long cycle costs no more than a short.
    measurable = (days >= days[0] + reach) & (days <= days[-1] - reach)
    totals = np.append(0.0, values.cumsum())
    first, end = (
        days.searchsorted(days[measurable] + offset) for offset in (-reach, reach + 1)
    )
    swing = values[measurable] - (totals[end] - totals[first]) / (end - first)
    _, phase, rows = np.unique(phase, return_inverse=True, return_counts=True)
    peers = np.bincount(phase[measurable], minlength=len(rows))
    ranked = swing[np.lexsort((swing, phase[measurable]))]
    seen, effects = peers > 0, np.zeros(len(rows))
    twice_middle = (2 * peers.cumsum() - peers - 1)[seen]
    effects[seen] = ranked[twice_middle // 2] / 2 + ranked[(twice_middle + 1) // 2] / 2
    # Sizes are compared, not squares, so that one spike cannot hide a season. Each phase's effect costs
    # one degree of freedom.
    unexplained = np.abs(swing - effects[phase[measurable]]).sum() / (
        len(swing) - seen.sum()
    )
    size = np.abs(swing).mean()
    if not (
        unexplained < (1 - MIN_SEASON_STRENGTH) * size
        and size > NOISE_TOLERANCE * np.abs(values).max()
    ):
        return nothing
    return np.where(
        seen, effects - effects.repeat(rows).cumsum()[-1] / rows[seen].sum(), 0.0
    )[phase]


def _detect_spikes(values: np.ndarray, typical_step: float) -> np.ndarray:
    """Each value's distance from the median around it, where that is exceptional.

    Near the ends the neighbourhood shrinks evenly, so a fresh change of level is not taken for a spike.
    """
    reach = NEIGHBOURHOOD_SIZE // 2
    medians = np.sort(np.column_stack(_shifted_values(values, reach)))[:, reach]
    for side in range(min(reach, (len(values) + 1) // 2)):
        medians[side], medians[-1 - side] = _median(values[: 2 * side + 1]), _median(
            values[-1 - 2 * side :]
        )
    return _threshold_deviations(
        values - medians, values, SPIKE_THRESHOLD * typical_step
    )


def _detect_level_shifts(values: np.ndarray, typical_step: float) -> np.ndarray:
    """The running total of lasting jumps.

    A jump lies where the means before and after a row differ most, and differ exceptionally even allowing
    for the series' usual drift.
    """
    jumps = np.zeros(len(values))
    if len(values) < 2 * NEIGHBOURHOOD_SIZE:
        return jumps
    before = slice(NEIGHBOURHOOD_SIZE)
    after = slice(NEIGHBOURHOOD_SIZE, -1)
    near = _shifted_values(values, NEIGHBOURHOOD_SIZE)
    inner = slice(NEIGHBOURHOOD_SIZE, 1 - NEIGHBOURHOOD_SIZE)
    changes = (
        sum(near[after]) / NEIGHBOURHOOD_SIZE - sum(near[before]) / NEIGHBOURHOOD_SIZE
    )[inner]
    jumps[inner] = changes - _median(changes)
    size = np.abs(jumps)
    sizes = np.array(_shifted_values(size, NEIGHBOURHOOD_SIZE))
    peak = _exceeds(size, sizes[before].max(axis=0)) & ~_exceeds(
        sizes[after].max(axis=0), size
    )
    return np.where(
        peak, _threshold_deviations(jumps, values, SHIFT_THRESHOLD * typical_step), 0.0
    ).cumsum()


def _threshold_deviations(
    distances: np.ndarray, values: np.ndarray, limit: float
) -> np.ndarray:
    return np.where(
        _exceeds(
            np.abs(distances), np.maximum(limit, NOISE_TOLERANCE * np.abs(values))
        ),
        distances,
        0.0,
    )


def _shifted_values(values: np.ndarray, reach: int) -> list[np.ndarray]:
    """The values from ``reach`` rows before each row to as many after it, with zeros beyond the ends."""
    padded = np.concatenate([np.zeros(reach), values, np.zeros(reach)])
    return [padded[first : first + len(values)] for first in range(2 * reach + 1)]


def _median(values: np.ndarray) -> float:
    ranked = np.sort(values)
    return ranked[(len(ranked) - 1) // 2] / 2 + ranked[len(ranked) // 2] / 2


def _exceeds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left > right`` as in SQL, where NaN is the greatest number."""
    return ~(left <= right) & ~np.isnan(right)
