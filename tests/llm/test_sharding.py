"""Tests for shard assignment using a lookup table."""

from collections import Counter

import pytest

from rainshed.llm.queries import SHARDS, document_shards
from rainshed.llm.sharding import (
    DEFAULT_NUM_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.support import documents
from tests.support import assert_same_rows, get_physical_plan, collect_rows, sample_dir


def test_shards_are_balanced_and_removing_one_remaps_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {7})
    assert set(Counter(before).values()) == {
        DEFAULT_NUM_SLOTS // 50,
        DEFAULT_NUM_SLOTS // 50 + 1,
    }
    assert (
        sum(old not in (new, 7) for old, new in zip(before, after))
        < 0.01 * DEFAULT_NUM_SLOTS
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 49), (0, 7), (8, 7), (1, 1), (1, 15_485_863)]
)
def test_lookup_table_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_write_shards_preserves_rows_and_colocates_equal_keys(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(100)] + [
        (1, "x" * 10**6),
        (None, None),
        (None, ""),
    ] * 2
    docs_df = documents(spark, rows)
    written_df = write_shards(
        docs_df.selectExpr("*", "'old' AS shard"), str(tmp_path / "out"), range(4)
    )

    assert_same_rows(written_df.toArrow(), docs_df.toArrow())
    assert len(set(collect_rows(written_df, "doc_id", "shard"))) == 101
    assert {path.name for path in tmp_path.glob("out/shard=*")} == {
        f"shard={n}" for n in range(4)
    }
    assert "hashpartitioning" not in get_physical_plan(assign_shards(docs_df, range(4)))
    assert write_shards(
        documents(spark, []), str(tmp_path / "none"), range(4)
    ).isEmpty()


def test_document_shards_query_uses_all_shards(spark):
    shard_by_doc_id = dict(
        collect_rows(document_shards(spark, sample_dir("sf0.01")), "doc_id", "shard")
    )
    assert len(shard_by_doc_id) == 1_000 and set(shard_by_doc_id.values()) == set(
        SHARDS
    )
