"""Build feed requests from date ranges and fetch them on the executors."""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilocast.session import broadcast_if_small, task_count

# Query strings appended to a feed's base URL: the zone, then the date range (daily) or single day (intraday).
DAILY_QUERY = "&zone=%d&start_date=%sT00:00&end_date=%sT22:00&time_trunc=day"
INTRADAY_QUERY = "&zone=%d&day=%s"

MAX_BROADCAST_FEEDS = 10_000
RETRIED_STATUSES = (408, 429, 500, 502, 503, 504)
BODIES_PER_BATCH = 64


def get_request_spans(ranges: DataFrame) -> DataFrame:
    """Return the distinct date spans to request: one per daily range and one per day of an intraday range.

    ``end_date`` is inclusive for daily ranges and exclusive for intraday ranges. Rows with other cadences,
    reversed ranges or null dates are dropped.
    """
    num_days = F.datediff("end_date", "start_date")
    is_daily = (F.col("cadence") == "daily") & (num_days >= 0)
    is_intraday = (F.col("cadence") == "intraday") & (num_days > 0)
    offsets = F.when(is_daily, F.array(F.lit(0))).when(
        is_intraday, F.sequence(F.lit(0), num_days - 1)
    )
    first_day = F.date_add("start_date", "offset")
    last_day = F.when(is_daily, F.col("end_date")).otherwise(first_day)
    return (
        ranges.withColumn("offset", F.explode(offsets))
        .select(
            "zone_id",
            "cadence",
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )
        .distinct()
    )


def plan_requests(ranges: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Build a request row with a ``url`` for each date span and each feed of the same cadence."""
    first_day = F.col("first_day").cast("string")
    last_day = F.col("last_day").cast("string")
    query = F.when(
        F.col("cadence") == "daily",
        F.format_string(DAILY_QUERY, "zone_id", first_day, last_day),
    ).otherwise(F.format_string(INTRADAY_QUERY, "zone_id", first_day))
    return (
        get_request_spans(ranges)
        .join(broadcast_if_small(endpoints, MAX_BROADCAST_FEEDS), "cadence")
        .select(
            "zone_id",
            "feed",
            "cadence",
            "first_day",
            "last_day",
            F.concat("base_url", query).alias("url"),
        )
    )


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout and retry settings for feed requests.

    Attributes:
        tasks: Number of fetch tasks. Defaults to at least one per core.
        connections: Concurrent requests per task.
        timeout: Socket inactivity timeout for each attempt, in seconds.
        attempts: Maximum attempts per request. Only transient failures are retried.
        backoff: Delay before the first retry, in seconds. Doubles with each retry.
    """

    tasks: int | None = None
    connections: int = 4
    timeout: float = 30.0
    attempts: int = 3
    backoff: float = 1.0


def fetch(requests: DataFrame, policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Fetch each request's ``url``, adding the response bytes as ``body`` or the failure as ``error``.

    Every action on the result sends the requests again, so write it to storage before using it.
    """
    schema = StructType(
        [*requests.schema, *StructType.fromDDL("body binary, error string")]
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.connections) as pool:
            for batch in batches:
                for row_indices in batched(range(batch.num_rows), BODIES_PER_BATCH):
                    chunk = batch.slice(row_indices[0], len(row_indices))
                    bodies, errors = zip(
                        *pool.map(
                            lambda url: fetch_url(url, policy), chunk["url"].to_pylist()
                        )
                    )
                    chunk = chunk.append_column("body", pa.array(bodies, pa.binary()))
                    yield chunk.append_column("error", pa.array(errors, pa.string()))

    num_tasks = policy.tasks or task_count(requests)
    return requests.repartition(num_tasks, "url").mapInArrow(fetch_partition, schema)


def fetch_url(url: str, policy: FetchPolicy) -> tuple[bytes | None, str | None]:
    """Fetch ``url`` with retries. Return ``(body, None)`` on success or ``(None, last_error)`` on failure."""
    attempt = 1
    while True:
        try:
            with urlopen(url, timeout=policy.timeout) as response:
                return response.read(), None
        except (OSError, HTTPException, ValueError) as error:
            if attempt >= policy.attempts or not _is_retryable(error):
                return None, f"{type(error).__name__}: {error}"
        time.sleep(policy.backoff * 2 ** (attempt - 1))
        attempt += 1


def _is_retryable(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code in RETRIED_STATUSES
    return isinstance(
        getattr(error, "reason", error), (TimeoutError, ConnectionError, HTTPException)
    )
