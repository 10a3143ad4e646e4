"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from rainshed.llm.corpus import CORPUS_TABLES
from tests.llm.support import documents, prose
from tests.support import collect_rows, table


def write_tables(spark, data_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, CORPUS_TABLES["labels"], labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force the shuffle joins used when document lists are too large to broadcast."""
    monkeypatch.setattr("rainshed.llm.rows.BROADCAST_ROWS", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.usefixtures("as_if_large")
def test_applies_each_stage_and_skips_completed_stages_on_rerun(spark, tmp_path):
    clean_rows = [
        (n, prose(n, 100 + n), "en", ["a", "b", None][n % 3]) for n in range(30)
    ]
    clean_rows += [(None, prose("no id", 100)), (30, prose("long", 20_000), None, "b")]
    # Synthetic low-quality documents.
    junk_rows = [(n, prose(n, 100).replace(" ", "### ")) for n in range(40, 55)]
    duplicate_rows = [
        (60, clean_rows[1][1]),
        clean_rows[2],
        (61, clean_rows[3][1] + " more"),
    ]
    labels = [*((n, 1) for n in range(20)), *((n, 0) for n in range(40, 50))]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean_rows, *junk_rows, *duplicate_rows, (70, None), (71, "")],
        labels,
    )
    pieces = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    def count_ids_after(stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.dtypes == documents(spark, []).dtypes
        return Counter(
            doc_id
            for (doc_id,) in collect_rows(stage_df, "doc_id")
            if doc_id not in (70, 71)
        )

    clean_counts = Counter(doc_id for doc_id, *_ in clean_rows)
    assert count_ids_after("quality") == clean_counts + Counter([2, 60, 61])
    assert count_ids_after("exact_dedup") == clean_counts + Counter([61])
    assert count_ids_after("near_dedup") == clean_counts
    mixed_counts = count_ids_after("mixing")
    assert all(mixed_counts[n] >= 2 for n in range(0, 30, 3))
    assert (
        Counter(
            doc_id for (doc_id,) in collect_rows(pieces.filter("start = 0"), "doc_id")
        )
        == mixed_counts
    )

    output_files = set(tmp_path.glob("out/*/*"))
    assert (
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").count()
        == pieces.count()
    )
    assert set(tmp_path.glob("out/*/*")) == output_files


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
