"""Streaming jobs for forecast documents: landing to Bronze, and Bronze to Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rainshed.bronze import registry
from rainshed.bronze.ingest import ForecastIngest, select_forecast_files, status_counts
from rainshed.bronze.snapshots import select_snapshots
from rainshed.silver.merge import IncrementalForecasts
from rainshed.streaming.job import StreamJob, input_schema


class BronzeStream(StreamJob):
    """Ingests files as they land, in run order. The registry persists state across batches."""

    name = "bronze_ingest"
    needs_order = True
    schema = input_schema("forecast_files", "file_name", "run_ts", "content")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_forecast_files(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        ForecastIngest(self.lake).ingest(batch_df)

    def result(self) -> DataFrame:
        """Return file counts by status, last upload time and current checksum for each code."""
        last_upload = F.max(when(col("status") == "uploaded", col("run_ts")))
        files_by_code = self.lake.file_log.read().groupBy("adm4_code")
        checksums = registry.get_source_checksums(
            registry.read_registry(self.lake), registry.FORECAST
        )
        return files_by_code.agg(
            *status_counts(), last_upload.alias("last_upload_ts")
        ).join(
            checksums.withColumnRenamed("entry_key", "adm4_code"), "adm4_code", "left"
        )


class SilverStream(StreamJob):
    """Merges Bronze objects into the Silver forecasts. Objects may arrive out of order."""

    name = "silver_forecast"
    schema = input_schema("bronze_objects", "object_path", "body")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_snapshots(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        IncrementalForecasts(self.lake).merge(batch_df)

    def result(self) -> DataFrame:
        return IncrementalForecasts(self.lake).forecasts.read()
