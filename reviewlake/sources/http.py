"""HTTP GET requests, sent from executors."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.schemas import INT, STRING, TIMESTAMP, struct

TIMEOUT_SECONDS = 30
RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)
REPLIES_PER_BATCH = 256
CONNECTIONS_PER_TASK = 8

REPLY = struct(fetched_at=TIMESTAMP, http_status=INT, body=STRING)
REPLY_ARROW_TYPES = (pa.timestamp("us", "UTC"), pa.int32(), pa.string())


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """The status and body of a reply, error replies included. Raises if none comes."""
    try:
        reply = urlopen(
            Request(url, headers={"Accept": "application/json"}), timeout=timeout
        )
    except HTTPError as error:
        reply = error
    with reply:
        return reply.status, reply.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Answers rows of `endpoint` and `params` with `fetched_at`, `http_status` and `body`.

    At most `connections` requests are open at a time. One that gets no reply has a null status and
    affects no other. Every action sends the requests again, so write the result before using it.
    """

    base_url: str
    connections: int = 64
    timeout: float = TIMEOUT_SECONDS
    retry_delays: tuple[float, ...] = (1, 4)
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        base = F.lit(self.base_url.rstrip("/") + "/")
        url = F.concat(
            base, F.col("endpoint"), F.lit("?"), _build_query_string(F.col("params"))
        )
        addressed = requests.withColumn("url", url).drop("endpoint", "params")
        return (
            addressed.repartition(self._tasks, "url")
            .mapInArrow(
                self._answer, StructType(addressed.schema.fields + REPLY.fields)
            )
            .drop("url")
        )

    def fetch(self, url: str) -> tuple[datetime, int | None, str | None]:
        """One reply, after waiting out each of `retry_delays` while the service is unavailable."""
        for delay in (0, *self.retry_delays):
            time.sleep(delay)
            try:
                status, body = self.get(url, self.timeout)
            except (OSError, HTTPException):
                status, body = None, None
            if status not in RETRYABLE_STATUSES:
                break
        return datetime.now(UTC), status, body

    @property
    def _tasks(self) -> int:
        return -(-self.connections // CONNECTIONS_PER_TASK)

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.connections // self._tasks) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, REPLIES_PER_BATCH):
                    rows = batch.slice(start, REPLIES_PER_BATCH)
                    replies = zip(*pool.map(self.fetch, rows["url"].to_pylist()))
                    for name, arrow_type, values in zip(
                        REPLY.names, REPLY_ARROW_TYPES, replies
                    ):
                        rows = rows.append_column(name, pa.array(values, arrow_type))
                    yield rows


def _build_query_string(params: Column) -> Column:
    """`name=value&...`, URL-encoded. Parameters with a null value are left out."""
    pairs = F.transform(
        F.map_entries(params),
        lambda p: F.concat(p["key"], F.lit("="), F.url_encode(p["value"])),
    )
    return F.array_join(pairs, "&")
