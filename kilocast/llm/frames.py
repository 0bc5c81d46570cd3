"""DataFrame helpers shared by the corpus operators. All run in the JVM, without Python UDFs."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilocast.session import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def sanitize_text(name: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def content_hash(*columns: str | Column) -> Column:
    """Hash the columns into a non-null 16-byte join key, wide enough to make accidental collisions negligible."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*halves))


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any existing column of the same name."""
    tmp_col = unique_column_name(df, "fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {name: F.col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_global_rank(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a zero-based global row number in the given order, without shuffling to a single partition.

    Range partitions are sorted in parallel, and only their row counts are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    row_index = F.col(name) % 2**_ROW_BITS
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return sorted_df.withColumn(name, long_array(offsets)[partition_id] + row_index)
