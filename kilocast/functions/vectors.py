"""Feature vectors as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble_vector(*columns: str) -> Column:
    """Combine the columns into a vector, or return null if any of them is null."""
    all_non_null = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    return F.when(
        all_non_null, F.array(*(F.col(name).cast("double") for name in columns))
    )


def total(values: Column) -> Column:
    """Sum the non-null elements of an array."""
    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + F.coalesce(value, F.lit(0.0))
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product, ignoring extra elements in the longer array."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def last_elements(values: Column, count: Column | int) -> Column:
    """Return the last ``count`` elements, or null if the array is too short."""
    return F.when(F.size(values) >= count, F.slice(values, -count, count))
