"""Jobs that ingest raw feed responses and delivered files into tables. Each is safe to rerun if interrupted."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.functions.parsing import is_json_object
from kilocast.operators.selection import latest
from kilocast.operators.splits import EVAL, TRAIN, split_at_date
from kilocast.plans.defaults import EVAL_START
from kilocast.session import materialize, resolve_output_folder, run_concurrently
from kilocast.sources import daily_feed, intraday_feed
from kilocast.sources.catalog import Namespace
from kilocast.sources.csv_files import (
    csv_export_table,
    read_with_inferred_schema,
    read_files,
    read_lines,
)
from kilocast.sources.folders import Folder
from kilocast.sources.series import (
    KWH_PER_GWH,
    read_daily,
    read_daily_feed,
    union_feeds,
    parse_timestamps,
)
from kilocast.sources.stored import StoredTable, by_month
from kilocast.sources.tables import (
    DAILY_DEMAND,
    DAILY_PAYLOADS,
    INTRADAY_ACTUALS,
    INTRADAY_PAYLOADS,
)

DELIVERY_SCHEMA = (
    "dataset string, file_id bigint, zone_id bigint, times date, values double"
)
MERGED_SCHEMA = "zone_id bigint, ts timestamp_ntz, dem double, added boolean"


def daily_feed_ingest(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the daily feed responses into one stored demand series per zone.

    Keeps the most recently fetched value for each date; ``versions`` counts the date's distinct values. Writes
    ``feed_series`` and ``daily_quarantine``, which lists invalid responses and points with the rejection reason.
    """
    output = resolve_output_folder(spark, output)
    parsed = daily_feed.read_points(DAILY_PAYLOADS.read(spark, source)).withColumn(
        "usable", F.isnull("reason")
    )
    with Folder.scratch(spark) as staging_path:
        parsed.write.partitionBy("usable").parquet(staging_path)
        points = spark.read.schema(parsed.schema).parquet(staging_path)
        StoredTable(spark, f"{output}/daily_quarantine").replace(
            daily_feed.rejected_points(points.filter("NOT usable"))
        )
        versions = (
            daily_feed.good_points(points.filter("usable"))
            .groupBy("zone_id", "times", "demand")
            .agg(F.max("fetched_at").alias("fetched_at"))
        )
        series = daily_feed.newest_points(versions, F.count("*").alias("versions"))
        columns = ["zone_id", "times", "demand", "fetched_at", "versions"]
        return (
            StoredTable(spark, f"{output}/feed_series")
            .replace(series.select(*columns))
            .read()
        )


def daily_series_upsert(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest feed values into the ``daily_series`` table, which is initialized from ``daily_demand``.

    Only new and changed rows are written. Returns the merged table with each row's ``action`` in this run:
    inserted, updated, unchanged, or kept (no matching point in the feed).
    """
    key_cols = list(daily_feed.POINT_KEY)
    output = resolve_output_folder(spark, output)
    table = StoredTable(
        spark,
        f"{output}/daily_series",
        DAILY_DEMAND.schema,
        key=key_cols,
        partition=by_month("times"),
    )
    if not table.exists():
        table.replace(
            read_daily(spark, source, keep_nulls=True).select(*key_cols, "demand")
        )
    fetched = materialize(read_daily_feed(spark, source).select(*key_cols, "demand"))
    existing = table.read(near=fetched).select(
        *key_cols, F.struct("demand").alias("stored")
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored.demand") == F.col("demand"), "unchanged")
        .otherwise("updated")
    )
    diff = materialize(
        fetched.join(existing, key_cols, "left").select(
            *key_cols, "demand", action.alias("action")
        )
    )
    table.append(diff.filter("action != 'unchanged'").drop("action"))
    return (
        table.read()
        .join(diff.drop("demand"), key_cols, "left")
        .fillna({"action": "kept"})
    )


def raw_payload_archive(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Store the latest complete response to each daily request, byte for byte, in the JSON table ``archive``.

    Returns the size and MD5 checksum of each body as read back from the archive.
    """
    complete_payloads = DAILY_PAYLOADS.read(spark, source).filter(
        is_json_object(F.col("body"))
    )
    latest_payloads = latest(
        complete_payloads,
        ["zone_id", "start_date", "end_date"],
        ["fetched_at", "payload_id"],
    )
    location = f"{resolve_output_folder(spark, output)}/archive"
    # The default format would truncate fetch timestamps to milliseconds.
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    archive = StoredTable(
        spark, location, DAILY_PAYLOADS.schema, file_format="json", options=options
    )
    return (
        archive.replace(latest_payloads)
        .read()
        .select(
            "zone_id",
            "start_date",
            "end_date",
            "payload_id",
            "fetched_at",
            F.octet_length("body").cast("long").alias("n_bytes"),
            F.md5("body").alias("body_md5"),
        )
    )


def daily_csv_export(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    eval_start: date = EVAL_START,
) -> DataFrame:
    """Export the daily feed to training and evaluation CSV folders, as single-precision GWh values.

    Both folders belong to the ``csv`` table and are overwritten atomically. Returns the rows as read back.
    """
    scaled = read_daily_feed(spark, source).select(
        "zone_id",
        "times",
        (F.col("demand").cast("float") / KWH_PER_GWH).cast("float").alias("values"),
        split_at_date("times", eval_start).alias("dataset"),
    )
    exported = (
        csv_export_table(spark, f"{resolve_output_folder(spark, output)}/csv")
        .replace(scaled)
        .read()
    )
    return exported.select(
        "zone_id", "times", "dataset", F.col("values").alias("scaled")
    )


def csv_warehouse_load(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Append the valid lines of newly delivered CSV files to the catalog tables ``train`` and ``eval``.

    Invalid lines go to the ``rejected_lines`` table. Each table's append is atomic and skips files that are
    already loaded. Returns the ``train`` and ``eval`` rows with their weekday. ``source`` may also be
    ``csv:<folder>``.
    """
    output = resolve_output_folder(spark, output)
    warehouse = Namespace(spark, f"{output}/warehouse", namespace)
    files = read_files(spark, source).filter(F.col("dataset").isin(TRAIN, EVAL))
    lines = materialize(
        read_lines(_exclude_loaded_files(warehouse, [TRAIN, EVAL], files)).filter(
            "line_no > 0"
        )
    )
    rejected = lines.filter("reason IS NOT NULL").drop("times", "values")
    warehouse.append(
        "rejected_lines", _exclude_loaded_files(warehouse, ["rejected_lines"], rejected)
    )
    accepted = lines.filter("reason IS NULL").select(
        "dataset", "file_id", "zone_id", "times", "values"
    )
    [staging_path] = (
        csv_export_table(spark, f"{output}/staging").replace(accepted).commits()
    )
    typed = read_with_inferred_schema(spark, staging_path, DELIVERY_SCHEMA)
    datasets = {
        dataset: typed.filter(F.col("dataset") == dataset).drop("dataset")
        for dataset in (TRAIN, EVAL)
    }
    run_concurrently(
        spark, *(partial(warehouse.append, *item) for item in datasets.items())
    )
    queries = (
        f"SELECT '{dataset}' AS dataset, file_id, zone_id, times, `values` AS scaled, dayofweek(times) AS dow"
        f" FROM `{warehouse.name}`.{dataset}"
        for dataset in datasets
    )
    return spark.sql(" UNION ALL ".join(queries))


def intraday_feed_ingest(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Append the records of both intraday feeds to the ``plan`` and ``actuals`` tables, skipping duplicates.

    Revised values become new records. Malformed responses and invalid timestamps go to ``intraday_quarantine``.
    """
    output = resolve_output_folder(spark, output)
    records = materialize(
        intraday_feed.read_records(INTRADAY_PAYLOADS.read(spark, source))
    )

    def load_feed(feed: str) -> DataFrame:
        table = StoredTable(
            spark,
            f"{output}/{feed}",
            intraday_feed.table_schema(feed),
            partition=by_month("ts"),
        )
        return table.insert_missing(
            intraday_feed.get_valid_records(records, feed)
        ).read()

    def quarantine() -> None:
        StoredTable(spark, f"{output}/intraday_quarantine").insert_missing(
            intraday_feed.get_rejected_records(records)
        )

    plan, actuals, _ = run_concurrently(
        spark, partial(load_feed, "plan"), partial(load_feed, "actuals"), quarantine
    )
    return union_feeds(plan, actuals).select(
        "zone_id", "feed", "ts", "pro", "pre", "dem"
    )


def intraday_actuals_merge(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Merge fetched records into the ``merged_actuals`` table, which is initialized from ``intraday_actuals``.

    The merge is insert-only: new records are flagged as ``added`` and existing ones are never overwritten.
    """
    key_cols = ["zone_id", "ts", "dem"]
    output = resolve_output_folder(spark, output)
    table = StoredTable(
        spark, f"{output}/merged_actuals", MERGED_SCHEMA, partition=by_month("ts")
    )
    if not table.exists():
        initial_records = (
            parse_timestamps(INTRADAY_ACTUALS.read(spark, source))
            .select(*key_cols)
            .distinct()
        )
        table.replace(initial_records.withColumn("added", F.lit(False)))
    records = intraday_feed.read_records(
        INTRADAY_PAYLOADS.read(spark, source), ["actuals"]
    )
    fetched = intraday_feed.get_valid_records(records, "actuals").withColumn(
        "added", F.lit(True)
    )
    return table.insert_missing(materialize(fetched), key_cols).read()


def _exclude_loaded_files(
    warehouse: Namespace, tables: list[str], rows: DataFrame
) -> DataFrame:
    """Drop rows whose ``file_id`` already exists in any of ``tables``."""
    for table in filter(warehouse.exists, tables):
        rows = rows.join(
            warehouse.table(table).select("file_id").distinct(), "file_id", "anti"
        )
    return rows
