"""Jobs that read the code list and fetch forecasts by replaying recorded API responses.

Jobs that write take the lake's ``root`` path and use a temporary lake if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from rainshed.bronze.fetch import fetch_forecasts, get_pending_codes
from rainshed.plans.inputs import Inputs
from rainshed.sources.code_list import parse_code_lines, write_code_list
from rainshed.sources.transports import RecordedTransport
from rainshed.storage.scratch import scratch_location


def code_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse village codes line by line, skipping comments and other administrative levels."""
    return parse_code_lines(Inputs(spark, data_dir).table("code_lines"))


def pending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed codes that are missing from the checksum registry and need fetching."""
    inputs = Inputs(spark, data_dir)
    codes = parse_code_lines(inputs.table("code_lines")).select("adm4").distinct()
    return get_pending_codes(codes, inputs.table("checksum_registry"))


def forecast_fetch_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fetch each listed village's forecast, with retries, and return every code's outcome."""
    inputs = Inputs(spark, data_dir)
    transport = RecordedTransport(inputs.table("fetch_responses"))
    run = fetch_forecasts(inputs.lake(root), prepare_code_list_file(inputs), transport)
    return run.outcomes.select("adm4", "status", "attempts", "content_md5")


def failed_codes_refetch(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fetch forecasts, then retry failed codes in a second run to recover from transient errors."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake(root)
    transport = RecordedTransport(inputs.table("fetch_responses"))
    first_run = fetch_forecasts(lake, prepare_code_list_file(inputs), transport)
    retry_run = fetch_forecasts(
        lake, first_run.failed_codes.uri, transport.after(first_run.outcomes)
    )
    failures = first_run.outcomes.filter("status = 'failed'").selectExpr(
        "adm4", "attempts AS first_attempts"
    )
    return failures.join(retry_run.outcomes, "adm4").selectExpr(
        *failures.columns,
        "attempts AS second_attempts",
        "status",
        "http_status AS last_http_status"
    )


def prepare_code_list_file(inputs: Inputs) -> str:
    """Write the code list as text to a scratch location and return its URI for the fetch job."""
    output_dir = scratch_location(inputs.spark, "code-list")
    write_code_list(inputs.table("code_lines").select("line"), output_dir)
    return output_dir.uri
