"""Tests for the corpus operators' CLI."""

import pytest

from rainshed.llm.__main__ import main
from tests.support import sample_dir


@pytest.mark.parametrize(
    ("job", "column"), [("exact-copies", "keep_id"), ("shard", "shard")]
)
def test_job_writes_one_row_per_document(spark, tmp_path, job, column):
    main([job, sample_dir("sf0.001"), f"{tmp_path}/result"])
    assert (
        spark.read.parquet(f"{tmp_path}/result").select(column).dropna().count() == 200
    )


def test_secrets_scan_requires_examples(tmp_path):
    with pytest.raises(SystemExit):
        main(["secrets", sample_dir("sf0.001"), f"{tmp_path}/result"])
