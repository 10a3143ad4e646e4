"""Fetch one forecast document per village."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lit, md5, when

from rainshed.bronze import registry
from rainshed.errors import MissingInputError, WriteConflictError
from rainshed.functions.jsontext import canonical_json
from rainshed.operators.combine import union_all
from rainshed.operators.numbering import number_rows
from rainshed.schemas import INPUT_TABLES
from rainshed.session import run_concurrently
from rainshed.sources.code_list import read_code_list, write_code_list
from rainshed.sources.files import FORECAST_SUFFIX
from rainshed.sources.transports import Transport
from rainshed.storage.lake import Lake
from rainshed.storage.location import Location
from rainshed.storage.scratch import (
    scratch_location,
    scratch_scope,
    stage_counting,
    stage_with_metrics,
)

log = logging.getLogger(__name__)

# At five requests per second, an interrupted run loses at most 15 minutes of work.
CHUNK_CODES = 4_500

_REGISTERED_MARKER = "_REGISTERED"
# Canonical forms of valid JSON values that count as an empty response.
_EMPTY_VALUES = ["null", "false", "0", "0.0", "-0.0", "{}", "[]", '""']


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit and backoff settings for fetching a code."""

    max_attempts: int = 3
    delay_seconds: float = 0.2
    backoff: float = 2.0
    rate_limit_seconds: float = 5.0

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("A fetch needs at least one attempt")

    def wait_after(self, attempt: int, http_status: Column) -> Column:
        """Return the backoff in seconds after a failed attempt, with extra delay for HTTP 429."""
        multiplier = self.backoff ** (attempt - 1)
        rate_limit_delay = when(
            http_status == 429, self.rate_limit_seconds + multiplier
        ).otherwise(0.0)
        return rate_limit_delay + self.delay_seconds * multiplier


@dataclass(frozen=True)
class FetchRun:
    """The result of a fetch run.

    ``outcomes`` has one row per listed code: ``adm4``, ``status``, ``attempts``, ``content_md5``
    and the last ``http_status``. ``landed`` points to the document table that the ingest reads,
    and ``failed_codes`` points to a code list for retrying in a later fetch.
    """

    outcomes: DataFrame
    counts: dict[str, int]
    landed: Location
    failed_codes: Location


def get_pending_codes(codes: DataFrame, registry_entries: DataFrame) -> DataFrame:
    """Return the codes not registered by a previous fetch."""
    return codes.join(_get_fetched_codes(registry_entries), "adm4", "left_anti")


def request_documents(
    codes: DataFrame, transport: Transport, policy: RetryPolicy
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the terminal responses (success or failed) and the success count for each attempt.

    The first attempt requests all codes; later attempts request only retryable ones. Responses are
    staged before being read, so Spark recomputation cannot resend a completed attempt's requests.
    """
    requests = codes.selectExpr("adm4", "0D AS wait_seconds")
    should_retry = col("status") == "retry"
    for attempt in range(1, policy.max_attempts + 1):
        responses = transport(requests.withColumn("attempt", lit(attempt)))
        classified = _classify_responses(
            responses, otherwise="retry" if attempt < policy.max_attempts else "failed"
        )
        classified, counts = stage_with_metrics(
            classified, "answers", *_status_counts("retry", "success")
        )
        yield classified.filter(~should_retry).withColumnRenamed(
            "attempt", "attempts"
        ), counts["success"]
        if not counts["retry"]:
            return
        wait_seconds = policy.wait_after(attempt, col("http_status"))
        requests = classified.filter(should_retry).select(
            "adm4", wait_seconds.alias("wait_seconds")
        )


def fetch_forecasts(
    lake: Lake,
    code_list_path: str,
    transport: Transport,
    policy: RetryPolicy | None = None,
    skip_fetched: bool = True,
    run_ts: datetime | None = None,
    chunk_codes: int = CHUNK_CODES,
) -> FetchRun:
    """Fetch forecasts for a code list, write them to the landing zone and register their checksums.

    Codes are processed in order, ``chunk_codes`` at a time. Each attempt's documents are written
    and then registered before the next attempt starts. An interrupted run keeps its landed
    documents, and the next run does not request them again.
    """
    run_ts = (run_ts or datetime.now(UTC)).astimezone(UTC)
    stamp = run_ts.strftime(
        "%Y%m%dT%H%M%S.%fZ" if run_ts.microsecond else "%Y%m%dT%H%M%SZ"
    )
    landing_dir = lake.landing / stamp
    failed_codes_path = lake.failed_codes / stamp
    if landing_dir.exists():
        raise WriteConflictError(
            f"A fetch has already landed documents in {landing_dir.uri}"
        )

    codes = read_code_list(lake.spark, code_list_path)
    _recover_interrupted_runs(lake)
    registry_entries = registry.read_registry(lake).filter(lit(skip_fetched))
    pending_codes = number_rows(
        get_pending_codes(codes, registry_entries), ["adm4"], "place", first=0
    )
    # Materialize the row numbers so that each chunk's scan can skip the other chunks' codes.
    pending_codes, pending_count = stage_counting(pending_codes, "pending")

    landing_dir.make_folder()
    skipped_codes = codes.join(
        _get_fetched_codes(registry_entries), "adm4", "left_semi"
    )
    outcomes_uri = scratch_location(lake.spark, "outcomes").uri
    for offset in range(0, max(1, pending_count), chunk_codes):
        chunk = pending_codes.filter(
            col("place").between(offset, offset + chunk_codes - 1)
        )
        with scratch_scope(lake.spark):
            attempt_results = request_documents(
                chunk, transport, policy or RetryPolicy()
            )
            chunk_outcomes = []
            for attempt, (responses, success_count) in enumerate(attempt_results, 1):
                if success_count:
                    _write_to_landing(
                        lake,
                        responses,
                        run_ts,
                        landing_dir / f"codes-{offset:010d}-wave-{attempt}",
                    )
                chunk_outcomes.append(responses.drop("body"))
            union_all(chunk_outcomes).write.parquet(outcomes_uri, "append")
    registry.compact_registry(lake)
    outcomes = (
        lake.spark.read.schema(chunk_outcomes[0].schema)
        .parquet(outcomes_uri)
        .unionByName(
            skipped_codes.selectExpr("adm4", "'skipped' AS status", "0 AS attempts"),
            allowMissingColumns=True,
        )
    )

    totals = outcomes.agg(
        count("*").alias("total"), *_status_counts("success", "failed", "skipped")
    )
    counts, _ = run_concurrently(
        lake.spark,
        lambda: totals.first().asDict(),
        lambda: write_code_list(
            outcomes.filter("status = 'failed'").select("adm4"), failed_codes_path
        ),
    )
    log.info("Fetch %s: %s", stamp, counts)
    return FetchRun(outcomes, counts, landing_dir, failed_codes_path)


def _write_to_landing(
    lake: Lake, responses: DataFrame, run_ts: datetime, batch_dir: Location
) -> None:
    documents = responses.filter("status = 'success'").select(
        "adm4",
        concat("adm4", lit(FORECAST_SUFFIX)).alias("file_name"),
        lit(run_ts).alias("run_ts"),
        col("body").alias("content"),
        "content_md5",
        "attempts",
    )
    batch_dir.create_table(documents, via=lake.drafts)
    _register_checksums(lake, batch_dir)


def _register_checksums(lake: Lake, batch_dir: Location) -> None:
    documents = lake.spark.read.schema("adm4 string, content_md5 string").parquet(
        batch_dir.uri
    )
    registry.append_entries(
        lake, registry.to_registry_entries(documents, registry.FETCH, "adm4")
    )
    (batch_dir / _REGISTERED_MARKER).create_text("", via=lake.drafts)


def _recover_interrupted_runs(lake: Lake) -> None:
    """Register batches left unregistered by interrupted runs (those with no failed-codes list)."""
    for stamp in sorted(
        {*lake.landing.entry_names("*Z")} - {*lake.failed_codes.entry_names("*")}
    ):
        for batch_name in (lake.landing / stamp).entry_names("codes-*"):
            if not (lake.landing / stamp / batch_name / _REGISTERED_MARKER).exists():
                _register_checksums(lake, lake.landing / stamp / batch_name)


def read_landed_files(lake: Lake) -> DataFrame:
    """Read the documents from all fetch runs using the ingest's input schema."""
    if not lake.landing.exists():
        raise MissingInputError(f"Nothing has been landed in {lake.landing.uri}")
    reader = lake.spark.read.schema(INPUT_TABLES["forecast_files"])
    return reader.parquet(lake.landing.uri, recursiveFileLookup=True)


def _get_fetched_codes(registry_entries: DataFrame) -> DataFrame:
    return registry.get_source_checksums(registry_entries, registry.FETCH).selectExpr(
        "entry_key AS adm4"
    )


def _classify_responses(responses: DataFrame, otherwise: str) -> DataFrame:
    """Mark documents as success, empty JSON and 404s as failed, and the rest as ``otherwise``."""
    value = col("value")
    http_status = col("http_status")
    is_document = ~value.isin(_EMPTY_VALUES)
    status = when(is_document, "success").when(
        value.isNotNull() | (http_status == 404), "failed"
    )
    parsed = responses.withColumn(
        "value", when(http_status == 200, canonical_json(col("body")))
    )
    return parsed.select(
        "adm4",
        status.otherwise(otherwise).alias("status"),
        "attempt",
        when(is_document, md5(value)).alias("content_md5"),
        "http_status",
        when(is_document, col("body")).alias("body"),
    )


def _status_counts(*statuses: str) -> list[Column]:
    return [count_if(col("status") == status).alias(status) for status in statuses]
