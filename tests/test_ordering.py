"""Test the deduplication, numbering and sequence operators against pure Python equivalents."""

from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, input_file_name

from rainshed.operators import sequences
from rainshed.operators.dedup import first_non_null_per_key, first_per_key
from rainshed.operators.numbering import number_rows, rank_descending
from tests.builders import START
from tests.support import collect_sorted_rows, table


def test_first_per_key_keeps_nulls_and_first_non_null_coalesces_rows(spark):
    df = table(
        spark,
        "key int, at int, a int, b int",
        [(1, 2, 2, 4), (1, 1, None, 3), (None, 5, 6, 7)],
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], "at")) == [
        (1, 1, None, 3),
        (None, 5, 6, 7),
    ]
    assert collect_sorted_rows(first_non_null_per_key(df, ["key"], "at")) == [
        (1, 2, 3),
        (None, 6, 7),
    ]


def test_row_numbers_are_consecutive_when_hot_key_spans_range_partitions(
    spark, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(0)
    keys = [
        (rng.choice(["hot", "hot", "", "Z", "é", "\uffee", "\U0001f327"]), n)
        for n in range(900)
    ]
    numbered_df = number_rows(
        table(spark, "a string, b int", keys).repartition(5), ["a", "b"], "id", 10
    )
    assert collect_sorted_rows(numbered_df) == [
        (*key, number) for number, key in enumerate(sorted(keys), 10)
    ]
    assert (
        numbered_df.filter("a = 'hot'").select(input_file_name()).distinct().count() > 1
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(table(spark, "a string", []), ["a"], "id").count() == 0


def test_rank_descending_handles_ties_and_null_keys(spark):
    df = table(
        spark,
        "key int, score double",
        [(None, 0.5), (None, 0.5), (None, 0.1), (1, 0.0)],
    )
    ranked_df = rank_descending(df, ["key"], "score", "rank")
    assert collect_sorted_rows(ranked_df) == [
        (1, 0.0, 1),
        (None, 0.1, 3),
        (None, 0.5, 1),
        (None, 0.5, 1),
    ]


def test_sequence_operators_carry_state_across_minute_boundaries(spark):
    rng = Random(1)
    seconds_by_key = {
        "hot": rng.sample(range(900), 400),
        "sparse": range(0, 9000, 700),
        None: [1, 2],
    }
    events = [
        (key, START + timedelta(seconds=second), rng.choice([None] * 25 + [second]))
        for key, seconds in seconds_by_key.items()
        for second in sorted(seconds)
    ]
    expected = []
    for _, key_events in groupby(events, key=lambda event: event[0]):
        previous_ts, last_non_null, count = None, None, 0
        for key, ts, value in key_events:
            count += value is not None
            expected.append((key, ts, value, previous_ts, last_non_null, count))
            previous_ts = ts
            last_non_null = last_non_null if value is None else value

    df = table(
        spark, "key string, at timestamp, value int", rng.sample(events, len(events))
    )
    df = sequences.with_previous(df, ["key"], "at", col("at"), "previous")
    df = sequences.with_last_non_null(df, ["key"], "at", col("value"), "known")
    df = sequences.with_running_count(df, ["key"], "at", col("value") >= 0, "count")
    assert collect_sorted_rows(df) == expected


@pytest.mark.parametrize(
    ("hours", "at_most", "sizes"),
    [
        ([0, 0, 0, 0, 1, 9], 8, [4, 1, 1]),
        ([0, 0, 1, 2], 3, [2, 1, 1]),
        (range(9), 3, [3, 3, 3]),
        ([], 3, [0]),
    ],
)
def test_time_slices_keep_equal_timestamps_together(spark, hours, at_most, sizes):
    df = table(
        spark, "at timestamp", [(START + timedelta(hours=hour),) for hour in hours]
    )
    assert [
        slice_df.count() for slice_df in sequences.time_slices(df, "at", at_most)
    ] == sizes
