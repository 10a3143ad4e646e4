"""Transports for fetching responses from the forecast service.

A transport maps a DataFrame of requests (``adm4``, ``attempt``, ``wait_seconds``) to a DataFrame of
responses (``adm4``, ``attempt``, ``http_status``, ``body``), one per request. The status is null if
the service did not respond. Retries are the caller's responsibility.
"""

from __future__ import annotations

import math
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, zeroifnull

from rainshed.operators.combine import skew_join
from rainshed.storage.scratch import stage

Transport = Callable[[DataFrame], DataFrame]
Response = tuple[int | None, str | None]

_RESPONSE_DDL = "adm4 string, attempt int, http_status int, body string"
_RESPONSES_PER_BATCH = 128
_REQUEST_KEY = ["adm4", "attempt"]
# Parquet skips data page by page, so small pages limit reads outside a lookup's key range.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordedTransport:
    """Replays recorded responses by code and attempt, without delays. A missing row is a timeout.

    Responses are staged once, range-partitioned by code. A fetch requests codes in order, so each
    request batch reads and shuffles only its own key range.
    """

    def __init__(self, responses: DataFrame):
        sorted_df = responses.repartitionByRange("adm4").sortWithinPartitions(
            "attempt", "adm4"
        )
        self.responses = stage(sorted_df, "recorded-answers", **_SMALL_PAGE_OPTIONS)

    def __call__(self, requests: DataFrame) -> DataFrame:
        bounds = requests.agg(
            *(array(F.min(key), F.max(key)) for key in _REQUEST_KEY)
        ).first()
        code_filter, attempt_filter = (
            col(key).between(*pair) for key, pair in zip(_REQUEST_KEY, bounds)
        )
        in_range_df = self.responses.filter(code_filter & attempt_filter)
        joined_df = requests.join(in_range_df.hint("merge"), _REQUEST_KEY, "left")
        return joined_df.select("adm4", "attempt", "http_status", "body")

    def after(self, outcomes: DataFrame) -> RecordedTransport:
        """Return a transport that skips the ``attempts`` responses already consumed per code."""
        joined_df = skew_join(
            self.responses, outcomes.select("adm4", "attempts"), ["adm4"], "left"
        )
        renumbered_df = joined_df.withColumn(
            "attempt", col("attempt") - zeroifnull("attempts")
        )
        return RecordedTransport(renumbered_df.filter("attempt > 0").drop("attempts"))


@dataclass(frozen=True)
class UrlClient:
    """Fetches one code using a URL template with an ``{adm4}`` placeholder."""

    url_template: str
    timeout_seconds: float = 30.0

    def __call__(self, code: str) -> Response:
        url = self.url_template.format(adm4=quote(code, safe=""))
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                # A file: URL, such as a local mirror of the service, has no HTTP status.
                return response.status or 200, response.read().decode(
                    "utf-8", errors="replace"
                )
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class LiveTransport:
    """Sends requests from parallel tasks under a global rate limit.

    Time is divided into ticks of one request each, assigned round-robin by partition ID. Tasks
    therefore share the limit without coordination, and a retried task keeps the same schedule.
    Keep ``spark.speculation`` disabled, or two attempts of a task will send requests on the same
    ticks.
    """

    client: Callable[[str], Response]
    requests_per_second: float = 5.0
    workers: int = 8

    def __post_init__(self) -> None:
        if self.requests_per_second <= 0 or self.workers < 1:
            raise ValueError(
                "A live fetch needs a positive rate and at least one worker"
            )

    def __call__(self, requests: DataFrame) -> DataFrame:
        sorted_df = requests.repartition(self.workers, "adm4").sortWithinPartitions(
            "wait_seconds"
        )
        return sorted_df.mapInArrow(self._work_through, _RESPONSE_DDL)

    def _work_through(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start_time = time.time()
        tick = 0
        for batch in batches:
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                requests = batch.slice(offset, _RESPONSES_PER_BATCH)
                responses = []
                for request in requests.to_pylist():
                    ready_at = max(time.time(), start_time + request["wait_seconds"])
                    tick = max(tick + 1, math.ceil(ready_at * self.requests_per_second))
                    tick += (partition_id - tick) % self.workers
                    time.sleep(max(0.0, tick / self.requests_per_second - time.time()))
                    responses.append(self.client(request["adm4"]))
                statuses, bodies = zip(*responses)
                yield (
                    requests.select(["adm4", "attempt"])
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column("body", pa.array(bodies, pa.string()))
                )
