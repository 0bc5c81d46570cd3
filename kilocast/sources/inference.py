"""Schema inference for intraday records."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilocast.sources.intraday_feed import parse_record_array


def parse_untyped_records(payloads_df: DataFrame) -> DataFrame:
    """Parse records into ``fields`` maps, skipping malformed responses and each response's first record."""
    records = parse_record_array(F.col("body"), "map<string, variant>")
    return (
        payloads_df.select(
            "payload_id",
            "zone_id",
            "feed",
            F.posexplode_outer(records).alias("record_no", "fields"),
        )
        .filter("record_no > 0")
        .drop("record_no")
    )


def infer_field_types(records_df: DataFrame) -> DataFrame:
    """Infer the narrowest ``field_type`` and count non-null values per feed and field, using all records."""
    # Prepend a null sentinel to each record's entries to count the records in the same pass.
    entries = F.explode(F.array_prepend(F.map_entries("fields"), F.lit(None)))
    base_type = F.substring_index(
        F.substring_index(F.schema_of_variant("entry.value"), "<", 1), "(", 1
    )
    type_counts_df = (
        records_df.select("feed", entries.alias("entry"))
        .groupBy("feed", F.col("entry.key").alias("field"), base_type.alias("kind"))
        .count()
        .withColumn("kind", F.nullif("kind", F.lit("VOID")))
    )
    field_type = (
        F.when(F.every(F.col("kind") == "BIGINT"), "bigint")
        .when(F.every(F.col("kind").isin("BIGINT", "DECIMAL", "DOUBLE")), "double")
        .when(F.every(F.col("kind") == "BOOLEAN"), "boolean")
        .otherwise("string")
    )
    field_stats_df = type_counts_df.groupBy("feed", "field").agg(
        field_type.alias("field_type"),
        F.sum(F.when(F.col("kind").isNotNull(), F.col("count")).otherwise(0)).alias(
            "filled"
        ),
        F.sum("count").alias("records"),
    )
    record_counts_df = field_stats_df.filter("field IS NULL").select("feed", "records")
    return (
        field_stats_df.filter("field IS NOT NULL")
        .drop("records")
        .join(record_counts_df, "feed")
    )


def cast_records(
    records_df: DataFrame, feed: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Flatten a feed's records into one column per field, cast to the types from :func:`infer_field_types`."""
    column_names = _sanitize_column_names(
        field_types, taken={"payload_id", "zone_id", "commit"}
    )
    columns = [
        F.try_element_at("fields", F.lit(field)).try_cast(field_type).alias(name)
        for (field, field_type), name in zip(field_types.items(), column_names)
    ]
    return records_df.filter(F.col("feed") == feed).select(
        "payload_id", "zone_id", *columns
    )


def table_name(feed: str) -> str:
    """Return a path-safe table name for a feed. Sanitised names include a hash to avoid collisions."""
    if re.fullmatch(r"[a-z]{1,60}", feed):
        return f"{feed}_records"
    stem = re.sub("[^a-z0-9]", "", feed.lower())[:60] or "feed"
    return f"{stem}_{hashlib.sha256(feed.encode()).hexdigest()[:12]}_records"


def _sanitize_column_names(fields: Iterable[str], taken: set[str]) -> Iterator[str]:
    """Yield valid, unique column names, appending underscores to resolve case-insensitive collisions."""
    for field in fields:
        name = re.sub(r"\W", "_", field, flags=re.ASCII) or "_"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        yield name
