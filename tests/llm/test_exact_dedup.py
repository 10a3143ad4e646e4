"""Tests for exact deduplication and the Misra-Gries summary it uses."""

from collections import Counter
from hashlib import sha256

import pytest

from rainshed.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from rainshed.llm.heavy_hitters import misra_gries
from rainshed.llm.queries import exact_copies
from tests.llm.support import documents, run_sql_file
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    sample_dir,
    collect_sorted_rows,
)

LONG_TEXT = "long " * 300_000
ROWS = [
    *[(1, "a b"), (2, "a\t\r\nb"), (3, " ab\x0b\x0c"), (4, "a\xa0b"), (None, "a   b")],
    *[
        (5, None),
        (6, ""),
        (7, " "),
        (8, LONG_TEXT + "x"),
        (9, LONG_TEXT + "y"),
        (None, "no id"),
    ],
    *[(10, "twice", "en"), (10, "twice", "de"), (10, "same id")],
    *[(100 + n, "hot") for n in range(30)] * 2,
]
EXPECTED_IDS = [2, 4, 7, 8, 9, 10, 10, 100, None]


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    result = exact_copies(spark, data_dir)
    assert_same_rows(result, run_sql_file("exact_copies", data_dir))
    assert "Python" not in get_physical_plan(result)


@pytest.mark.parametrize("counters", [2, 999])
def test_keeps_one_row_per_digest_regardless_of_hot_key_handling(spark, counters):
    docs = documents(spark, ROWS)
    marked_docs = mark_exact_copies(docs, counters).toArrow()
    assert len(marked_docs) == len(ROWS)
    assert [
        doc_id
        for doc_id, is_kept in collect_sorted_rows(marked_docs, "doc_id", "kept")
        if is_kept
    ] == EXPECTED_IDS
    assert {
        (None, 2, 4, False, sha256(b"ab").hexdigest()),
        (5, 7, 3, False, sha256(b"").hexdigest()),
        (129, 100, 60, False, sha256(b"hot").hexdigest()),
    } <= set(collect_rows(marked_docs))

    deduplicated_df = drop_exact_copies(docs, counters)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in EXPECTED_IDS
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_copies(documents(spark, [])).isEmpty()


def test_misra_gries_undercount_is_within_error_bound(spark):
    items = spark.range(6_000, numPartitions=7).selectExpr(
        "int(3000 / (1 + id % 2999)) AS item"
    )
    summary = dict(collect_rows(misra_gries(items, "item", counters=9)))
    assert 3 <= len(summary) <= 9
    for (item,), count in Counter(collect_rows(items)).items():
        assert count - 6_000 / 10 <= summary.get(item, 0) <= count
