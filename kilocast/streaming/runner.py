"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.session import resolve_output_folder
from kilocast.sources.stored import Partition, StoredTable

MAX_COMMITS = 32


def merge_with_stored(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union and deduplicate batch and stored rows, flagging those not yet stored as ``new``."""
    combined_df = batch_df.withColumn("new", F.lit(True)).unionByName(
        stored_df.withColumn("new", F.lit(False))
    )
    return combined_df.groupBy(*batch_df.columns).agg(F.every("new").alias("new"))


class StreamOutput:
    """Manages a streaming job's tables and checkpoint under ``<output>/<name>``."""

    def __init__(self, spark: SparkSession, output: str | None, name: str):
        self.folder = f"{resolve_output_folder(spark, output)}/{name}"
        self._spark = spark
        self._tables: list[StoredTable] = []

    def table(
        self,
        name: str,
        schema: str,
        *,
        key: Sequence[str] = (),
        partition: Partition | None = None,
    ) -> StoredTable:
        """Register and return a table. A partition is compacted once ``MAX_COMMITS`` batches have written to it."""
        table = StoredTable(
            self._spark, f"{self.folder}/{name}", schema, key=key, partition=partition
        )
        self._tables.append(table)
        return table

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        poll_seconds: int | None,
    ) -> None:
        """Call ``process_batch`` with each new micro-batch and its ID. An interrupted batch is replayed on restart.

        Returns once all available files are processed or, with ``poll_seconds``, once the query is stopped.
        """

        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            for table in self._tables:
                table.compact(MAX_COMMITS)

        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_and_compact).trigger(**trigger)
        writer.option(
            "checkpointLocation", f"{self.folder}/progress"
        ).start().awaitTermination()
