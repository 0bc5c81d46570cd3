"""A fixed seasonal profile to use as a regressor for integer-indexed time series."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The profile follows a cosine for this fraction of the period, then decays exponentially at this rate.
COSINE_FRACTION = 0.4
DECAY_RATE = 3


def season_phase(time: Column, period: int = 365, offset: int = 0) -> Column:
    """Return the phase of ``time`` within its period, in [0, 1) even for negative times."""
    return F.pmod(time.cast("long") + offset, F.lit(period)) / period


def season_profile(phase: Column) -> Column:
    """Evaluate the unit-amplitude seasonal profile at ``phase``."""
    return F.when(phase < COSINE_FRACTION, F.cos(2 * math.pi * phase)).otherwise(
        F.exp(-DECAY_RATE * phase)
    )
