"""Data quality monitoring for the forecast slot feed."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, lit, shiftright, when

from rainshed.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    utc_date,
)
from rainshed.schemas import SLOT_KEY
from rainshed.silver.cleaning import VALID_RANGES, has_key, is_impossible
from rainshed.storage.scratch import stage
from rainshed.streaming.job import StreamJob, input_schema

_DEFECT_COLUMNS = ["late_rows", "keyless_rows", "impossible_rows"]
_BITMAP_COLUMNS = ["records", *_DEFECT_COLUMNS]
# Record IDs are tracked in blocks of 2**6, as bigint bitmaps with one bit per ID.
_BLOCK_SHIFT = 6


class FeedMonitor(StreamJob):
    """Counts total, duplicate, late and invalid rows by arrival hour.

    Rows may arrive out of order and arbitrarily late: there is no watermark, and state is stored in
    a date-partitioned table. Bitmaps provide exact distinct counts. Record IDs come in contiguous
    ranges, so storing one row per block is much cheaper than one row per record.
    """

    name = "feed_monitor"
    schema = input_schema(
        "forecast_slots", *SLOT_KEY, "slot_id", "run_ts", "received_at", *VALID_RANGES
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        mask = expr(f"shiftleft(1L, int(pmod(slot_id, {2**_BLOCK_SHIFT})))")
        conditions = [
            lit(True),
            micros_between(col("run_ts"), col("received_at")) > DAY * MICROS_PER_SECOND,
            ~has_key(),
            reduce(or_, map(is_impossible, VALID_RANGES)),
        ]
        return stream_df.select(
            period_start(col("received_at"), HOUR).alias("hour_start"),
            shiftright("slot_id", _BLOCK_SHIFT).alias("block"),
            lit(1).alias("rows_received"),
            *(
                when(cond, mask).otherwise(0).alias(name)
                for name, cond in zip(_BITMAP_COLUMNS, conditions)
            ),
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Merge the batch into the stored bitmaps and recompute the hourly metrics.

        Bitwise OR is idempotent, so a reprocessed batch only needs its row counts zeroed.
        """
        day = utc_date(col("hour_start"))
        state_table = self.lake.mart(f"{self.name}_blocks", day)
        updates = _aggregate_blocks(batch_df)
        if (
            state_table.exists()
            and state_table.properties()["batch_number"] == self.batch_number
        ):
            updates = updates.withColumn("rows_received", lit(0))
        merged_blocks = state_table.merge_partitions(
            stage(updates, "changed-blocks"),
            _aggregate_blocks,
            batch_number=self.batch_number,
        )
        hourly_metrics = merged_blocks.groupBy("hour_start").agg(
            F.sum("rows_received").alias("rows_received"),
            expr("sum(rows_received - bit_count(records)) AS repeats"),
            *[F.sum(bit_count(name)).alias(name) for name in _DEFECT_COLUMNS],
        )
        self.lake.mart(self.name, day).replace_partitions(hourly_metrics)

    def result(self) -> DataFrame:
        return self.lake.mart(self.name).read()


def _aggregate_blocks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "block").agg(
        F.sum("rows_received").alias("rows_received"),
        *[bit_or(name).alias(name) for name in _BITMAP_COLUMNS],
    )
