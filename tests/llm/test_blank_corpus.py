"""Tests for every job and pipeline stage on stored rows containing only nulls and whitespace."""

import pytest
from pyspark.sql.functions import expr

from corpus_pipeline import STAGES
from rainshed.llm import queries
from rainshed.llm.corpus import CORPUS_TABLES, read_corpus
from tests.llm.support import documents
from tests.support import collect_rows, collect_sorted_rows, table

ROWS = [(1, None), (2, ""), (3, " \n"), (None, None), (None, None)]
IDS = [doc_id for doc_id, _ in ROWS]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write the blank corpus. Documents include a map column, which Spark can't compare or hash."""
    data_dir = tmp_path_factory.mktemp("blank")
    dfs_by_name = {
        "documents": documents(spark, ROWS).withColumn("set", expr("map('a', doc_id)")),
        "labels": table(
            spark, CORPUS_TABLES["labels"], [(1, 1), (2, 1), (3, 1), (None, None)]
        ),
        "embeddings": table(
            spark, CORPUS_TABLES["embeddings"], [(n, None) for n in IDS]
        ),
    }
    for name, df in dfs_by_name.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "holds"),
    [
        (queries.quality_scores, "score BETWEEN 0.7 AND 1 AND held_out IS NOT NULL"),
        (queries.shingle_groups, "n_shingles = 0 AND component_id <=> doc_id"),
        (queries.embedding_groups, "n_links = 0 AND component_id <=> vec_id AND kept"),
        (
            queries.exact_copies,
            "keep_id = 3 AND group_size = 5 AND kept = (doc_id <=> 3)",
        ),
        (queries.document_languages, "lang_pred = 'und' AND score = 0"),
        (
            queries.source_mix,
            "size = 0 AND source_size = 0 AND target = 0 AND taken = 0",
        ),
        (queries.document_shards, "shard BETWEEN 0 AND 63"),
        (queries.packed_pieces, "length = 1 AND doc_tokens = 1 AND sequence_id = 0"),
    ],
)
def test_job_returns_defined_result_for_every_row(spark, tables, job, holds):
    assert collect_rows(job(spark, tables).select(expr(holds).alias("holds"))) == [
        (True,)
    ] * len(ROWS)


@pytest.mark.parametrize(
    ("name", "kept"),
    [("quality", IDS), ("exact_dedup", [3]), ("near_dedup", IDS), ("mixing", [])],
)
def test_stage_keeps_expected_rows_and_preserves_schema(spark, tables, name, kept):
    docs = read_corpus(spark, tables)
    result = dict(STAGES)[name](spark, docs, tables)
    assert result.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == kept
