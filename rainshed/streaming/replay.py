"""Backfill a streaming job's tables by replaying archived data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from rainshed.functions.times import timestamp_literal
from rainshed.operators.sequences import time_slices
from rainshed.storage.location import Location
from rainshed.streaming.job import StreamJob


def replay(
    job: StreamJob, archive_df: DataFrame, time_col: str, num_batches: int = 3
) -> DataFrame:
    """Write the archive to the job's inbox in time-ordered batches and return the job's result.

    Rows with equal timestamps go in the same batch. The job stops after each batch and resumes from
    its checkpoint for the next. Batches are written atomically and rows already in the inbox are
    skipped, so a replay can be interrupted, rerun or extended with more rows.
    """
    inbox = job.lake.stream(job.name, "inbox")
    pending_df = archive_df.select(*dict.fromkeys([*job.schema.names, time_col]))
    num_delivered = inbox.count_entries("delivery-*")
    if num_delivered:
        job.catch_up(inbox.uri)
        pending_df = _find_undelivered_rows(pending_df, inbox, time_col)
        if pending_df.isEmpty():
            return job.result()
    for index, batch_df in enumerate(
        time_slices(pending_df, time_col, max(1, num_batches - num_delivered)),
        num_delivered,
    ):
        (inbox / f"delivery-{index:06d}").create_table(batch_df, via=job.lake.drafts)
        job.catch_up(inbox.uri)
    return job.result()


def _find_undelivered_rows(
    archive_df: DataFrame, inbox: Location, time_col: str
) -> DataFrame:
    inbox_df = inbox.spark.read.schema(archive_df.schema).parquet(
        inbox.uri, recursiveFileLookup=True
    )
    inbox_count, high_watermark = inbox_df.agg(
        count("*"), unix_micros(F.max(time_col))
    ).first()
    if not inbox_count:
        return archive_df
    is_newer = col(time_col) > timestamp_literal(high_watermark)
    newer_df = archive_df.filter(is_newer)
    older_df = archive_df.filter(~is_newer)
    # Run a row-level diff only if the row counts up to the high watermark differ.
    return (
        newer_df
        if older_df.count() == inbox_count
        else newer_df.union(older_df.exceptAll(inbox_df))
    )
