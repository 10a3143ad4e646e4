"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage reads the full output of the previous stage. All but the last preserve their input
columns, regardless of name, and return empty output for empty input. Null ids are passed through.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rainshed import get_session
from rainshed.llm.corpus import read_corpus
from rainshed.llm.exact_dedup import drop_exact_copies
from rainshed.llm.jaccard import drop_near_duplicates
from rainshed.llm.mixing import mix_documents
from rainshed.llm.quality import drop_low_quality, fit_quality_model
from rainshed.llm.queries import UNSHARDED_MIX, pack_for_training
from rainshed.llm.rows import staging_settings
from rainshed.storage.location import Location
from rainshed.storage.scratch import scratch_location, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.7 by a classifier trained on the ``labels`` table.

    Null and blank texts are scored like any other text. Without usable labels, all rows are kept.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, including repeated rows and blank texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Texts without words are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight.

    Texts without words are dropped. Documents crossing either end of a source's quota are
    truncated at that boundary.
    """
    mixed = mix_documents(docs, UNSHARDED_MIX)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and sequence position. Repeated rows are each packed."""
    return pack_for_training(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Write each stage to ``{output}/{name}`` as Parquet and read back the final output.

    Rerunning with the same directory resumes after the last completed stage. Without ``output``,
    results go to scratch storage that lasts for the lifetime of the application.
    """
    output_dir = (
        Location(spark, output) if output else scratch_location(spark, "corpus")
    )
    docs = read_corpus(spark, sf_dir)
    for name, transform in STAGES:
        stage_dir = output_dir / name
        if not stage_dir.exists():
            with staging_settings(spark), scratch_scope(spark):
                stage_dir.create_table(
                    transform(spark, docs, sf_dir), via=output_dir / "drafts"
                )
        docs = spark.read.parquet(stage_dir.uri)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session(), *sys.argv[1:])
