"""Input table definitions and schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.session import repartition_small_scan

CATALOG_PREFIX = "catalog:"
BYTES_PER_BATCH = 128 * 2**30


@dataclass(frozen=True)
class InputTable:
    """An input table read by jobs.

    A job's ``source`` is a directory containing the tables as ``<name>.parquet``, or ``catalog:<namespace>``
    to look them up by name in the session catalog. Single-table jobs also accept a direct reference to a
    table with any name: a path ending in ``.parquet``, or ``catalog:<namespace>.<table>``.

    Attributes:
        name: Default table name.
        schema: DDL schema.
        document_id: Unique ID column, for tables whose rows are whole documents that are expensive to parse.
    """

    name: str
    schema: str
    document_id: str | None = None

    def location(self, source: str) -> str:
        """Return the path to the table's files."""
        source = source.rstrip("/")
        return (
            source if source.endswith(".parquet") else f"{source}/{self.name}.parquet"
        )

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read the full table."""
        if source.startswith(CATALOG_PREFIX):
            df = self._conformed(spark.table(self._catalog_name(spark, source)))
        else:
            df = spark.read.schema(self.schema).parquet(self.location(source))
        return repartition_small_scan(df, self.document_id) if self.document_id else df

    def append(self, df: DataFrame, source: str) -> None:
        """Conform ``df`` to the table schema and append it as new files."""
        self._conformed(df).write.mode("append").parquet(self.location(source))

    def stream(
        self, spark: SparkSession, source: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's existing and new files, splitting any backlog into bounded micro-batches."""
        limit = (
            ("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else ("maxBytesPerTrigger", BYTES_PER_BATCH)
        )
        reader = spark.readStream.option(*limit)
        if source.startswith(CATALOG_PREFIX):
            return self._conformed(reader.table(self._catalog_name(spark, source)))
        # A file stream source requires a directory or a glob. This glob also matches a single-file table.
        return reader.schema(self.schema).parquet(
            self.location(source).removesuffix(".parquet") + "{.parquet}"
        )

    def _catalog_name(self, spark: SparkSession, source: str) -> str:
        name = source.removeprefix(CATALOG_PREFIX)
        return name if spark.catalog.tableExists(name) else f"{name}.{self.name}"

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )


NETWORK_LAYERS = (
    "array<struct<kind: string, kernel: array<array<double>>, recurrent: array<array<double>>,"
    " bias: array<double>>>"
)

# Ingestion config: one row per feed, and one row per requested date range.
FEED_ENDPOINTS = InputTable(
    "feed_endpoints", "feed string, cadence string, base_url string"
)
FETCH_RANGES = InputTable(
    "fetch_ranges",
    "range_id bigint, zone_id bigint, cadence string, start_date date, end_date date",
)

# Daily kWh per zone: raw responses per fetch, the append-only series as ingested, and delivered CSV files.
DAILY_PAYLOADS = InputTable(
    "daily_payloads",
    "payload_id bigint, zone_id bigint, start_date date, end_date date, fetched_at timestamp_ntz, body string",
    document_id="payload_id",
)
DAILY_DEMAND = InputTable("daily_demand", "zone_id bigint, times date, demand double")
MULTIYEAR_DEMAND = InputTable("multiyear_demand", DAILY_DEMAND.schema)
CSV_FILES = InputTable(
    "csv_files",
    "file_id bigint, zone_id bigint, dataset string, csv_text string",
    document_id="file_id",
)

# Intraday kW per zone, as raw responses and parsed records: scheduled (pro), expected (pre) and measured (dem).
INTRADAY_PAYLOADS = InputTable(
    "intraday_payloads",
    "payload_id bigint, zone_id bigint, feed string, feed_day date, fetched_at timestamp_ntz, body string",
    document_id="payload_id",
)
INTRADAY_PLAN = InputTable(
    "intraday_plan",
    "zone_id bigint, ts string, pro double, pre double, feed_day date, fetched_at timestamp_ntz",
)
INTRADAY_ACTUALS = InputTable(
    "intraday_actuals",
    "zone_id bigint, ts string, dem double, feed_day date, fetched_at timestamp_ntz",
)

# Long time series, indexed by days since the start of metering.
FEEDER_LOADS = InputTable("feeder_loads", "feeder_id bigint, day_no int, load_mw float")

# Externally supplied models, one row per saved version. Linear weights are ordered oldest lag first.
SAVED_LINEAR_MODELS = InputTable(
    "saved_linear_models",
    "model_id bigint, zone_id bigint, saved_at timestamp_ntz, bias double, weights array<double>",
)
SAVED_NETWORKS = InputTable(
    "saved_networks",
    f"network_id bigint, model_name string, saved_at timestamp_ntz, layers {NETWORK_LAYERS}",
)
