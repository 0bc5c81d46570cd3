"""Daily series as CSV: delivered files with the header ``times,values``, and our own exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from kilocast.functions.parsing import (
    decimal_number,
    evaluate_once,
    finite_or_null,
    parse_iso_date,
)
from kilocast.operators.selection import latest
from kilocast.operators.splits import EVAL, TRAIN
from kilocast.session import create_small_dataframe
from kilocast.sources.stored import Partition, StoredTable
from kilocast.sources.tables import CSV_FILES

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd"}
FOLDER_PREFIX = "csv:"


def read_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``csv_files`` table or, for a ``csv:<folder>`` source, every ``.csv`` file under that folder.

    Files read from a folder also get a ``path`` column. ``zone_id=<n>``, ``file_id=<n>`` and ``dataset=<name>`` are
    parsed from any path segment. By default the zone is 0, the file ID is a hash of the path, and the dataset is
    evaluation if the file name contains "eval", otherwise training.
    """
    if not source.startswith(FOLDER_PREFIX):
        return CSV_FILES.read(spark, source)

    def extract_path_value(key: str) -> Column:
        return F.try_element_at(
            F.regexp_extract_all("path", F.lit(rf"\b{key}=(-?\w+)")), F.lit(-1)
        )

    options = {
        "wholetext": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.csv",
    }
    files_df = spark.read.text(source.removeprefix(FOLDER_PREFIX), **options)
    default_dataset = F.when(
        F.substring_index("path", "/", -1).contains(EVAL), EVAL
    ).otherwise(TRAIN)
    return files_df.selectExpr(
        "_metadata.file_path AS path", "value AS csv_text"
    ).select(
        F.coalesce(
            extract_path_value("file_id").try_cast("long"), F.xxhash64("path")
        ).alias("file_id"),
        F.coalesce(extract_path_value("zone_id").try_cast("long"), F.lit(0)).alias(
            "zone_id"
        ),
        F.coalesce(extract_path_value("dataset"), default_dataset).alias("dataset"),
        "path",
        "csv_text",
    )


def read_lines(files_df: DataFrame, *, single_precision: bool = False) -> DataFrame:
    """Parse each ``csv_text`` into one row per non-empty line, with ``line_no`` starting at 0 for the header.

    A valid line has a date, a comma and an optional finite number, parsed into ``times`` and ``values``. Any
    other line, including a header, gets a rejection ``reason``.
    """
    exploded_lines = F.posexplode(F.split("csv_text", r"\r?\n")).alias(
        "line_no", "line"
    )
    lines_df = files_df.select(
        *files_df.drop("csv_text").columns, exploded_lines
    ).filter("line != ''")
    cells = F.col("cells")
    number = F.col("parsed.number")
    parsed = F.struct(
        (F.size(cells) == 2).alias("two_cells"),
        parse_iso_date(F.get(cells, 0)).alias("times"),
        decimal_number(F.get(cells, 1)).alias("number"),
    )
    values = (
        finite_or_null(number.cast("float").cast("double"))
        if single_precision
        else number
    )
    reason = (
        F.when(~F.col("parsed.two_cells"), "bad_cell_count")
        .when(F.col("parsed.times").isNull(), "bad_date")
        .when(values.isNull() & ~F.col("line").endswith(","), "bad_value")
    )
    return (
        lines_df.withColumn("cells", evaluate_once(F.split("line", ",")))
        .withColumn("parsed", evaluate_once(parsed))
        .select(
            *lines_df.columns,
            "parsed.times",
            values.alias("values"),
            reason.alias("reason"),
        )
    )


def get_latest_values(lines_df: DataFrame) -> DataFrame:
    """Deduplicate valid :func:`read_lines` values per dataset, zone and date by latest file, then highest value."""
    key_cols = ["dataset", "zone_id", "times"]
    df = lines_df.filter("reason IS NULL AND values IS NOT NULL").selectExpr(
        *key_cols, "file_id", "`values` AS value"
    )
    return latest(df, key_cols, ["file_id", "value"])


def csv_export_table(
    spark: SparkSession, location: str, schema: str | None = None
) -> StoredTable:
    """Return a table stored as CSV files with headers, partitioned by ``dataset``."""
    partition = Partition("dataset", "dataset", rebalance=False)
    return StoredTable(
        spark,
        location,
        schema,
        partition=partition,
        file_format="csv",
        options=CSV_OPTIONS,
    )


def read_with_inferred_schema(
    spark: SparkSession, folder: str, schema: str
) -> DataFrame:
    """Read CSV files with headers, infer their column types, and validate them against ``schema``.

    Integers are widened to the expected type. An all-null column is inferred as string, so strings are
    cast too, and the load fails if a value cannot be cast.
    """
    expected_schema = StructType.fromDDL(schema)
    if not spark.read.text(folder).inputFiles():
        return create_small_dataframe(spark, [], expected_schema)
    inferred_df = spark.read.options(**CSV_OPTIONS).csv(folder, inferSchema=True)
    columns = []
    for field in expected_schema:
        inferred_type = inferred_df.schema[field.name].dataType
        column = F.col(field.name)
        error_message = f"Column {field.name} holds {inferred_type.simpleString()}, not {field.dataType.simpleString()}"
        both_numeric = isinstance(inferred_type, NumericType) and isinstance(
            field.dataType, NumericType
        )
        if not both_numeric and inferred_type not in (field.dataType, StringType()):
            raise ValueError(error_message)
        cast_column = column.try_cast(field.dataType)
        cast_failed = column.isNotNull() & cast_column.isNull()
        columns.append(
            F.when(cast_failed, F.raise_error(error_message))
            .otherwise(cast_column)
            .alias(field.name)
        )
    return inferred_df.select(*columns)
