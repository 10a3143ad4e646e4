"""Base class for streaming jobs: Parquet file source, checkpointing and micro-batch handling."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rainshed.errors import MissingInputError, RainshedError
from rainshed.schemas import INPUT_TABLES
from rainshed.storage.lake import Lake
from rainshed.storage.location import Location
from rainshed.storage.scratch import scratch_scope


def input_schema(table: str, *columns: str) -> StructType:
    """Return the declared schema for the given columns of an input table."""
    return StructType([INPUT_TABLES[table][name] for name in columns])


class StreamJob(ABC):
    """Streams files from an inbox directory into the lake's tables.

    The checkpoint is stored in the lake, so a restarted job resumes where it stopped. Spark may
    reprocess the last micro-batch after a restart, so ``apply`` must be idempotent.
    """

    name: ClassVar[str]
    schema: ClassVar[StructType]
    needs_order: ClassVar[bool] = False

    def __init__(self, lake: Lake):
        self.lake = lake
        self.batch_number: int | None = None

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the target tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self,
        inbox: str,
        trigger_interval: str | None = None,
        batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files at ``trigger_interval``, such as "1 minute", or only once if None.

        A backlog is processed as one micro-batch, or split into batches of about ``batch_bytes``.
        Splitting follows file modification time rather than event time, so it is not supported
        for jobs that set ``needs_order``.
        """
        if batch_bytes and self.needs_order:
            raise RainshedError(
                f"{self.name} needs its rows in order and cannot split a backlog"
            )
        spark = self.lake.spark
        if not Location(spark, str(inbox)).exists():
            raise MissingInputError(f"No inbox at {inbox}")
        options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        reader = spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **options
        )
        writer = (
            self.transform(reader.parquet(str(inbox)))
            .writeStream.option(
                "checkpointLocation", self.lake.stream(self.name, "checkpoint").uri
            )
            .foreachBatch(self._handle)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, inbox: str) -> None:
        """Process the files added to the inbox since the last run, then stop."""
        self.start(inbox).awaitTermination()

    def _handle(self, batch_df: DataFrame, batch_number: int) -> None:
        self.batch_number = batch_number
        with scratch_scope(self.lake.spark):
            self.apply(batch_df)
